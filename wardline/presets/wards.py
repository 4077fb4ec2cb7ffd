"""Normalised keywords for classifying French ward names."""

from wardline.functions.text import Vocabulary

# Terms and abbreviations for intensive care.
INTENSIVE_CARE = Vocabulary(
    substrings=(
        "reanimation",
        "soins intensifs",
        "soin intensif",
        "surveillance continue",
        "soins critiques",
        "soin critique",
    ),
    words=("rea", "usi", "usc", "usic", "usinv"),
)

# Terms and abbreviations for paediatric and neonatal care.
PAEDIATRIC = Vocabulary(
    substrings=("pediatr", "neonat", "enfant", "nourrisson"), words=("ped", "neona")
)

# Report labels for `icu_stay_flag`.
ICU_LABELS = {0: "Non-ICU", 1: "ICU"}
