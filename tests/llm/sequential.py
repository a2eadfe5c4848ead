"""Brute-force reference implementations of triplet mining and conversation tries."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from tests.llm.texts import whitespace_tokenize


def expected_triplets(
    rows: Sequence[tuple],
    anchors: Iterable[int],
    max_positives: int = 5,
    max_negatives: int = 10,
) -> Iterator[tuple]:
    """Yield triplets by scoring each anchor against every other ``(id, label, vector)`` row."""
    rows_by_id = {row[0]: row for row in rows}
    for anchor, label, vector in map(rows_by_id.get, anchors):
        scored = sorted(
            (
                -sum(a * b for a, b in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, other_label, other_vector in rows
            if vec_id != anchor
        )
        negatives = [(-s, vec_id) for s, vec_id, same_label in scored if not same_label]
        for pos_score, positive in [
            (-s, vec_id) for s, vec_id, same_label in scored if same_label
        ][:max_positives]:
            hard_negatives = [
                (score, vec_id)
                for score, vec_id in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            for rank, (score, negative) in enumerate(hard_negatives[:max_negatives], 1):
                yield anchor, positive, rank, negative, pos_score, score


def expected_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> Iterator[tuple]:
    """Yield one trie node per distinct conversation prefix, with brute-force statistics."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for prefix in subtree:
            subtree += children[prefix]
        tokens_saved = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(whitespace_tokenize(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[prefix] for prefix in subtree),
            tokens_saved,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
