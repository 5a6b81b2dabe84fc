"""Reference implementation of the published Porter2 algorithm, used to validate the Spark expression stemmer."""

VOWELS = set("aeiouy")

# The algorithm's exceptional forms and suffix tables.
EXCEPTIONS = {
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
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
STEP_1A_INVARIANTS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _find_region_start(word: str, start: int) -> int:
    candidates = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i - 1] in VOWELS and word[i] not in VOWELS
    )
    return next(candidates, len(word))


def _ends_with_short_syllable(word: str) -> bool:
    if len(word) < 2 or word[-1] in VOWELS or word[-2] not in VOWELS:
        return False
    return len(word) == 2 or (word[-3] not in VOWELS and word[-1] not in "wxY")


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def stem(word: str) -> str:
    if word in EXCEPTIONS or len(word) < 3:
        return EXCEPTIONS.get(word, word)
    for i in range(len(word)):
        if word[i] == "y" and (i == 0 or word[i - 1] in VOWELS):
            word = word[:i] + "Y" + word[i + 1 :]
    r1 = next(
        (len(p) for p in ("gener", "commun", "arsen") if word.startswith(p)),
        _find_region_start(word, 0),
    )
    r2 = _find_region_start(word, r1)

    base, suffix = _split_suffix(word, ["sses", "ied", "ies", "s", "us", "ss"])
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(base[:-1]):
        word = base
    if word in STEP_1A_INVARIANTS:
        return word

    base, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and VOWELS & set(base):
        if base.endswith(tuple(2 * letter for letter in "bdfgmnprt")):
            word = base[:-1]
        else:
            word = base + "e" * (
                base.endswith(("at", "bl", "iz"))
                or (len(base) == r1 and _ends_with_short_syllable(base))
            )

    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2)
    if (
        suffix
        and len(base) >= r1
        and base[-1] in {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix, base[-1])
    ):
        word = base + STEP_2[suffix]

    base, suffix = _split_suffix(word, STEP_3)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3[suffix]

    base, suffix = _split_suffix(word, STEP_4)
    if len(base) >= r2 and (suffix != "ion" or base[-1] in "st"):
        word = base

    base, suffix = _split_suffix(word, "el")
    if suffix == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    ):
        word = base
    elif suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.replace("Y", "y")
