"""Labelled names and standard notices of common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

# The license report counts and locates exact matches of these three phrases.
KEY_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

NOTICES = (
    *KEY_PHRASES,
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "you may not use this file except in compliance with the License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl-2", "GNU Lesser General Public License, version 2"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def notice_table(spark: SparkSession) -> DataFrame:
    """Return `NOTICES` as a DataFrame of templates with `label` and `text` columns."""
    rows = (
        struct(lit(label).alias("label"), lit(text).alias("text"))
        for label, text in NOTICES
    )
    return spark.tvf.inline(array(*rows))
