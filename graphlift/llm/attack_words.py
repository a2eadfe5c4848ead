"""Lexicons for detecting personal attacks in four languages, grouped by clause grammar symbol.

A word with two roles, such as "you're" or "matarte", maps to two symbols. So does a pronoun that
cannot be used in direct address, since only a bare target marks the next word as name-calling.
"""

from collections.abc import Mapping

from graphlift.llm.clause_grammar import (
    BELITTLING,
    CURSE,
    FILLER,
    HARM,
    INSULT,
    INTENT,
    NEGATOR,
    REFLEXIVE,
    REPORT,
    SPEAKER,
    TARGET,
)

# Maps each symbol sequence to the whitespace-separated words that produce it.
Cues = Mapping[tuple[int, ...], str]

ENGLISH = {
    (
        INSULT,
    ): """asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot idiotic idiots
        imbecile jackass jerk loser losers lowlife moron moronic morons scum scumbag stupid""",
    (
        BELITTLING,
    ): "brainless disgusting dumb fool fools pathetic ugly useless worthless",
    (CURSE,): "damn fuck",
    (
        HARM,
    ): "beat burn choke destroy die drown hang hurt kill murder punch shoot stab strangle",
    (INTENT,): "deserve go gonna going hope i'll shall should wanna want we'll will",
    (TARGET,): "u y'all you",
    (TARGET, FILLER): "ur you're your yours",
    (TARGET, INTENT): "you'll",
    (REFLEXIVE,): "yourself yourselves",
    (SPEAKER,): "i i've we we've",
    (
        NEGATOR,
    ): """ain't aren't can't cannot didn't don't hardly isn't neither never no nobody not
        wasn't weren't won't wouldn't""",
    (
        REPORT,
    ): """according accused alleged called claimed claims quoted reported reportedly said
        says shouted testified told wrote yelled""",
    (FILLER,): "a all an are be is just really so such the to very was were",
}
GERMAN = {
    (
        INSULT,
    ): """abschaum arschloch blödmann dreckskerl dummkopf idiot idioten idiotin mistkerl
        schlampe schwachkopf trottel versager vollidiot""",
    (BELITTLING,): "blöd dumm ekelhaft erbärmlich hässlich hirnlos nutzlos wertlos",
    (CURSE,): "fick verpiss",
    (
        HARM,
    ): """abstechen erschießen erstechen erwürgen häng schlagen sterben töte töten umbringen
        verletzen vernichten verprügeln verrecken""",
    (
        INTENT,
    ): "hoffe sollst sollt solltest verdienst werde werden werdet will wirst wollen",
    (TARGET,): "du",
    (TARGET, FILLER): "dein deine dich dir euch seid",
    (SPEAKER,): "ich wir",
    (NEGATOR,): "kein keine keinen keiner nicht nie niemals niemand",
    (
        REPORT,
    ): "angeblich behauptet behauptete berichtete nannte rief sagt sagte schrie schrieb",
    (FILLER,): "bist das der die doch echt ein eine einen einfach ist sehr so wirklich",
}
FRENCH = {
    (
        INSULT,
    ): """abruti abrutie connard connasse crétin crétine idiot idiote imbécile salaud salope
        stupide""",
    (BELITTLING,): "bête débile dégoûtant inutile minable moche nul nulle pathétique",
    (
        HARM,
    ): "blesser buter crever détruire étrangler frapper mourir poignarder tabasser tuer",
    (INTENT,): "allez allons devrais devriez j'espère mérites va vais vas veux",
    (INTENT, HARM): "détruirai frapperai tuerai tuerons",
    (TARGET,): "toi",
    (TARGET, FILLER): "t'es te tu vous",
    (SPEAKER,): "j'ai je nous",
    (NEGATOR,): "aucun jamais n'es n'est n'êtes ne pas",
    (REPORT,): "affirme affirmé crié déclaré disait dit écrit prétend selon traité",
    (FILLER,): "de es est êtes la le si tellement très trop un une vraiment",
}
SPANISH = {
    (
        INSULT,
    ): """cabrón cretino escoria estúpida estúpido gilipollas idiota idiotas imbécil
        pendejo""",
    (BELITTLING,): "asquerosa asqueroso fea feo inútil patética patético tonta tonto",
    (CURSE, TARGET): "jódete",
    (HARM,): "apuñalar destruir estrangular golpear herir matar morir mueras",
    (
        HARM,
        TARGET,
    ): "apuñalarte destruirte estrangularte golpearte herirte mataros matarte",
    (HARM, REFLEXIVE): "mátate muérete",
    (INTENT,): "deberías espero mereces ojalá quiero vamos vas voy",
    (INTENT, HARM): "destruiré golpearé mataré mataremos mato",
    (TARGET,): "tú usted",
    (TARGET, FILLER): "eres sois te",
    (SPEAKER,): "nosotros yo",
    (NEGATOR,): "jamás nadie ningún ninguna no nunca",
    (REPORT,): "afirmó declaró dice dicen dijo escribió gritó llamó según",
    (FILLER,): "a el es la muy que tan un una",
}

CUES = {"en": ENGLISH, "de": GERMAN, "fr": FRENCH, "es": SPANISH}
