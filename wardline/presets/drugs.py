"""Heart-failure drug classes and the optimal medical therapy (OMT) score."""

from wardline.functions.codes import DrugClass

# ATC prefixes of the five classes in the patient table.
DRUG_CLASSES = {
    "beta_blocker": DrugClass(("C07",)),
    "acei": DrugClass(("C09A", "C09B")),
    "arb": DrugClass(("C09C", "C09D"), excluded=("C09DX04",)),
    "anti_aldosterone": DrugClass(("C03DA",)),
    "furosemide": DrugClass(("C03CA01",)),
}

# ATC prefixes of two newer classes: sacubitril/valsartan and SGLT2 inhibitors.
NEWER_DRUG_CLASSES = {
    "arni": DrugClass(("C09DX04",)),
    "sglt2_inhibitor": DrugClass(("A10BK",)),
}

# Therapy pillars. Each scores one point if the patient has any of its drug classes.
OMT_PILLARS = (("beta_blocker",), ("acei", "arb"), ("anti_aldosterone",))
FOUR_PILLARS = (
    ("beta_blocker",),
    ("acei", "arb", "arni"),
    ("anti_aldosterone",),
    ("sglt2_inhibitor",),
)

# Reports show the full range of the four-pillar score, regardless of which score they use.
OMT_LEVELS = (0, 1, 2, 3, 4)
