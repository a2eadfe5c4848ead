"""Feature extraction, encoding and classification for sets of named features (``traits``)."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    stack,
    transform,
    when,
)

from graphlift.operators.triples import has_iri_object
from graphlift.vocabulary import RDF_TYPE

# Added to every row so that even an empty feature set produces a vector.
_CONSTANT_FEATURE = ""
# Maximum number of features indexed by a vocabulary, which Spark collects and broadcasts.
MAX_VOCABULARY_SIZE = 1 << 20


def build_predicate_profiles(triples: DataFrame) -> DataFrame:
    """Return each subject ``s`` with its outgoing and incoming predicates as ``traits``.

    ``rdf:type`` is excluded. Profile size is bounded by the predicate vocabulary, even for hubs.
    """
    is_feature = col("p") != RDF_TYPE
    outgoing = when(is_feature, concat(lit("out "), "p"))
    incoming = concat(lit("in "), "p")
    target = when(is_feature & has_iri_object(), col("o"))
    endpoints = stack(lit(2), "s", outgoing, lit(True), target, incoming, lit(False))
    return (
        triples.select(endpoints.alias("s", "trait", "is_subject"))
        .dropna(subset="s")
        .groupBy("s")
        .agg(
            sort_array(collect_set("trait")).alias("traits"),
            bool_or("is_subject").alias("is_subject"),
        )
        .filter("is_subject")
        .drop("is_subject")
    )


class FeatureEncoder:
    """Encodes ``traits`` as a binary ``features`` vector over all features in ``examples``.

    Above ``dimensions`` distinct features, it switches to feature hashing rather than drop any.
    """

    def __init__(self, examples: DataFrame, dimensions: int = MAX_VOCABULARY_SIZE):
        params = {"inputCol": "all_traits", "outputCol": "features", "binary": True}
        padded = self._padded(examples)
        if padded.select(explode("all_traits")).distinct().count() <= dimensions:
            self._model = CountVectorizer(vocabSize=dimensions, **params).fit(padded)
        else:
            self._model = HashingTF(numFeatures=dimensions, **params)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        return self._model.transform(self._padded(df)).drop("all_traits")

    @staticmethod
    def _padded(df: DataFrame) -> DataFrame:
        return df.withColumn("all_traits", array_append("traits", _CONSTANT_FEATURE))


def classify(
    examples: DataFrame, df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Add ``chances`` to ``df``: a map from each ``answer`` label to its predicted probability.

    Trains Bernoulli naive Bayes on ``examples``, which must not be empty. Training is a single
    counting pass, so the model does not depend on how the examples are partitioned. The optional
    ``weight_col`` holds the number of identical examples that each row represents.
    """
    encoder = FeatureEncoder(examples)
    indexer = StringIndexer(
        inputCol="answer", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    estimator = NaiveBayes(modelType="bernoulli", smoothing=0.5)
    if weight_col:
        estimator.setWeightCol(weight_col)
    model = estimator.fit(indexer_model.transform(encoder.encode(examples)))
    # Round because feature order is nondeterministic and affects the last digits of float sums.
    rounded = transform(vector_to_array(col("probability")), lambda x: F.round(x, 9))
    probabilities = map_from_arrays(lit(indexer_model.labels), rounded)
    return model.transform(encoder.encode(df)).select(
        *df.columns, probabilities.alias("chances")
    )
