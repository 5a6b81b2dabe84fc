"""The Snowball English (Porter2, release 2) stemmer, implemented as chained Spark string expressions.

The published algorithm tests suffixes against regions R1 and R2. Here each region is a regex for the text that must
precede the suffix. Each step first inserts a ``#`` marker before the longest matching suffix, so a shorter suffix is
never used when the longest fails its condition. Input words must be lowercase letters, as produced by the tokenizer.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column

Rule = tuple[str, str]

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy#]"
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"

# R1 starts after one of three special prefixes (even if a marked suffix overlaps it), or else after the first syllable.
_BEFORE_R1 = f"(?>gener|commun|arsen|(?!commu#n|ars#en|arse#n){_SYLLABLE})"
_R1_PREFIX = f"{_BEFORE_R1}[^#]*"
_R2_PREFIX = f"{_BEFORE_R1}{_SYLLABLE}[^#]*"
_SHORT_SYLLABLE_ENDING = (
    f"(?:{_VOWEL}{_CONSONANT}|[^#]*{_CONSONANT}{_VOWEL}[^aeiouywxY#])"
)

# Porter2 exceptions: irregular forms, invariant words, and words that are invariant after plural removal.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = "sky|news|howe|atlas|cosmos|bias|andes"
_INVARIANT_SINGULAR = "inning|outing|canning|herring|earring|proceed|exceed|succeed"

# Suffixes replaced in R1 (steps 2 and 3) or removed in R2 (step 4).
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "lessli": "less",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness": "",
}
_STEP_4 = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize": ""
}


def _build_suffix_rules(
    region: str,
    suffix_map: Mapping[str, str],
    special_cases: Iterable[tuple[str, str, str]],
) -> list[Rule]:
    """Build rules that mark the longest suffix, replace it if the prefix matches, and strip any leftover marker."""
    cases = [
        *(
            (region, suffixes, replacement)
            for suffixes, replacement in suffix_map.items()
        ),
        *special_cases,
    ]
    suffix_pattern = "|".join(suffixes for _, suffixes, _ in cases)
    rules = [
        (f"^({prefix})#(?:{suffixes})$", f"$1{replacement}")
        for prefix, suffixes, replacement in cases
    ]
    return [(f"({suffix_pattern})$", "#$1"), *rules, ("#", "")]


_RULES: list[Rule] = [
    # Mark consonant y as Y; the last rule restores it.
    (f"(^|{_VOWEL})y", "$1Y"),
    # Step 1a: plurals.
    ("(?<=ss)es$", ""),
    ("^(.?)ie[ds]$", "$1ie"),
    ("ie[ds]$", "i"),
    (f"^({_CONSONANT}*+{_VOWEL}.*[^us])s$", "$1"),
    # Step 1b: past tenses and participles. Keep the marker after suffix removal so the stem fix-up rules can match it.
    ("(eed|ed|ing)(?:ly)?$", "#$0"),
    (f"^({_R1_PREFIX})#eed(?:ly)?$", "$1ee"),
    (f"^({_CONSONANT}*+{_VOWEL}[^#]*)#(?:ed|ing)(?:ly)?$", "$1#"),
    ("(at|bl|iz)#$", "$1e"),
    (r"([bdfgmnprt])\1#$", "$1"),
    (f"^(?={_BEFORE_R1}#)({_SHORT_SYLLABLE_ENDING})#$", "$1e"),
    ("#", ""),
    # Step 1c: replace a final y with i after a non-initial consonant.
    (f"^(.+{_CONSONANT})[yY]$", "$1i"),
    *_build_suffix_rules(
        _R1_PREFIX,
        _STEP_2,
        [
            (f"{_R1_PREFIX}(?<=l)", "ogi", "og"),
            (f"{_R1_PREFIX}(?<=[cdeghkmnrt])", "li", ""),
        ],
    ),
    *_build_suffix_rules(_R1_PREFIX, _STEP_3, [(_R2_PREFIX, "ative", "")]),
    *_build_suffix_rules(_R2_PREFIX, _STEP_4, [(f"{_R2_PREFIX}(?<=[st])", "ion", "")]),
    # Step 5: remove a final e or the second l of a final ll.
    (f"^({_R2_PREFIX}|(?!{_SHORT_SYLLABLE_ENDING}e$){_R1_PREFIX})e$", "$1#"),
    (f"^({_R2_PREFIX})(?<=l)l$", "$1"),
    ("#", ""),
    ("Y", "y"),
]


def english_stem(word: ColumnOrName) -> Column:
    """Stem a lowercase word. Letters outside a-z count as consonants; one- and two-letter words are unchanged.

    The expression chain is long, so apply it to distinct words and join the stems back.
    """
    word = stem = as_column(word)
    for pattern, replacement in _RULES:
        stem = F.regexp_replace(stem, pattern, replacement)
    irregular_stems = F.map_from_arrays(
        F.lit(list(_IRREGULAR)), F.lit(list(_IRREGULAR.values()))
    )
    invariant_stem = F.regexp_substr(
        word, F.lit(f"^(?:..?|{_INVARIANT})$|^(?:{_INVARIANT_SINGULAR})(?=s?$)")
    )
    return F.coalesce(F.try_element_at(irregular_stems, word), invariant_stem, stem)
