"""Normalization and keyword matching for French free text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, translate, trim

# Translation table for accent folding. Other characters are left unchanged.
ACCENTED = "éèêëàâçïîôùû"
UNACCENTED = "eeeeaaciiouu"

_WORD_CHARACTER = r"[\p{L}\p{Nd}\p{M}_]"


def normalize_text(text: Column) -> Column:
    """Lowercase text, strip common accents, and collapse and trim whitespace. Null becomes ''."""
    folded = translate(lower(coalesce(text, lit(""))), ACCENTED, UNACCENTED)
    return trim(regexp_replace(folded, r"\p{IsWhite_Space}+", " "))


@dataclass(frozen=True)
class Vocabulary:
    """Search terms: `substrings` match anywhere, while `words` match only as whole words."""

    substrings: tuple[str, ...] = ()
    words: tuple[str, ...] = ()

    def found_in(self, text: Column) -> Column:
        """Check whether normalized text contains any of the terms."""
        patterns = [re.escape(substring) for substring in self.substrings]
        patterns += [
            f"(?<!{_WORD_CHARACTER}){re.escape(word)}(?!{_WORD_CHARACTER})"
            for word in self.words
        ]
        return text.rlike("|".join(patterns)) if patterns else lit(False)
