"""Language tagging of page keys, as JVM-side column expressions.

A page key such as ``Title_en.wikipedia.org_all-access_all-agents`` carries its
language as the two lower-case letters that start the leftmost match of
``xx.wikipedia.org``. The dots match any character and case matters, so
``simple.wikipedia.org`` tags as ``le`` and ``EN.WIKIPEDIA.ORG`` has no tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two ASCII lower-case letters, any character, "wikipedia", any character, "org".
# (?s) lets the dots match line breaks too.
LANGUAGE_PATTERN = r"(?s)([a-z]{2}).wikipedia.org"

NO_LANG = "no_lang"

# The eight segments that are modelled: seven large wikis plus untagged pages.
MODELLED_LANGUAGES = ["en", "fr", "zh", "de", "es", "ja", "ru", "no_lang"]

# Display names of the modelled segments; any other tag has no name.
LANGUAGE_LABELS = {
    "en": "English",
    "zh": "Chinese",
    "ja": "Japanese",
    "fr": "French",
    "de": "German",
    "ru": "Russian",
    "es": "Spanish",
    "no_lang": "Unidentified",
}


def language_of(col: Column | str) -> Column:
    """Tag expression: the two-letter code, or ``no_lang`` for no match or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    code = F.regexp_extract(c, LANGUAGE_PATTERN, 1)
    return F.coalesce(F.nullif(code, F.lit("")), F.lit(NO_LANG))


def label_of(col: Column | str) -> Column:
    """Display name of a language tag; NULL for tags outside the eight segments."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for code, label in LANGUAGE_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), c)
