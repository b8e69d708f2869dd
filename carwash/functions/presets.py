"""Domain constants of the dealership data: vocabularies, rewrites, ranges and rule sets.

Operators take these as arguments; nothing else in the package hard-codes them.
"""

from __future__ import annotations

REPLACEMENT_CHAR = "\ufffd"
NBSP = "\u00a0"
EURO = "\u20ac"

# A regex class matching one character that is NOT Unicode white space (Java's \p{IsWhite_Space}).
# Spelled out so that Spark and RE2-based engines agree (RE2's \s misses the no-break space).
NON_SPACE_CLASS = (
    r"[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The complementary class: one Unicode white-space character.
WHITESPACE_CLASS = NON_SPACE_CLASS.replace("[^", "[", 1)

# Valid inclusive range of the customers' financial rate.
RATE_RANGE = (544, 74185)

# Valid inclusive ranges of the prospects' numeric columns.
PROSPECT_BOUNDS = {"age": (18, 84), "taux": (544, 74185), "nbenfantacharge": (0, 4)}

# Allowed values and ranges of the catalogue columns.
CATALOGUE_SETS = {
    "longueur": ("courte", "moyenne", "longue", "tres longue"),
    "couleur": ("blanc", "bleu", "gris", "noir", "rouge"),
}
CATALOGUE_RANGES = {"puissance": (55, 507), "nbplaces": (5, 7), "nbportes": (3, 5)}

LENGTH_CLASSES = ("courte", "moyenne", "longue", "tres longue")

# Encoding repairs of emission model names, applied in this order after lower-casing.
EMISSION_ENCODING_REPAIRS = (("ã©", "e"), ("ã", "a"))

# Literal rewrites of emission model names, applied in this order, everywhere in the text.
EMISSION_MODEL_REWRITES = (
    ("copper", "cooper"),
    ("e- tense", "e-tense"),
    ("5p", ""),
    ("eq ", ""),
    ("120 ah", ""),
    ("nouvelle", ""),
    ("nissan", ""),
    ("tfsi e", "tfsie"),
    ("rover range", "range"),
    ("rover lwb", "rover"),
    ("rover sport", "rover"),
    ("rover swb", "rover"),
    ("xdrive", ""),
    ("combi", ""),
)

# The catalogue side of the model names only gets the first rewrite.
CATALOGUE_MODEL_REWRITES = (("copper", "cooper"),)

# Trim and body words that end a base model name.
MODEL_STOP_WORDS = (
    "4matic", "active", "berline", "cabrio", "coupe", "crossback", "e-hybrid", "e-tense",
    "electric", "electrique", "hyb.", "hybrid", "hybride", "moteur", "phev", "plug-in",
    "roadster", "s-phev", "se", "sportback", "sw", "tourer", "xdrive",
)

# Words that end a base model name but belong to it.
MODEL_END_MARKERS = ("ev400", "forfour", "t5", "t6", "t8")

# An engine-size token: a decimal number with an optional ch/kw/t suffix, or an integer with one.
ENGINE_TOKEN_PATTERN = r"^([0-9]+\.[0-9]+(ch|kw|t)?|[0-9]+(ch|kw|t))$"

# Family-status synonyms, replaced in this order everywhere in the lower-cased text.
FAMILY_STATUS_SYNONYMS = (("seule", "celibataire"), ("seul", "celibataire"), ("divorcee", "divorce(e)"))
FAMILY_STATUS_UNKNOWN = ("", "?", "n/d")

# Sex spellings, replaced case-sensitively in this order everywhere in the untrimmed text.
SEX_SYNONYMS = (
    ("Femme", "F"),
    ("F" + REPLACEMENT_CHAR + "minin", "F"),
    ("Masculin", "M"),
    ("Homme", "M"),
    ("H", "M"),
)

# Children imputed from family status when the count is missing or -1.
CHILDREN_BY_STATUS = {"celibataire": 0, "marie(e)": 2, "divorce(e)": 2, "en couple": 2}
CHILDREN_SENTINELS = (-1,)

# Placeholder ages that mean "unknown".
AGE_SENTINELS = (-1, 0)

# Share of customers owning a second car, used to fill unknown flags.
SECOND_CAR_RATE = 0.13
SPLIT_SEED = 42

# Literal lookup of length classes: (class, rank).
LENGTH_RANKS = (("courte", 1), ("moyenne", 2), ("longue", 3), ("tres longue", 4))

# Text spellings accepted as booleans (lower-cased, trimmed).
TRUE_SPELLINGS = ("true", "1", "t", "y", "yes")
FALSE_SPELLINGS = ("false", "0", "f", "n", "no")
