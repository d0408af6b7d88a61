"""Licence scans by canonical digest.

Texts that differ only in case, punctuation, line breaks, copyright lines or equivalent
spellings have the same canonical form.  The digest of that form is looked up, with a hash
join, among the digests of known licence texts.  Every line is also read for notices that
name licences, such as "Released under the MIT License." or "Licensed under CC BY-NC 4.0."
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import once

# Names of licences in canonical form; the version that follows a name replaces the "-*".
NAMES = {
    "GPL-*": ("gnu general public license", "general public license", "gnu gpl", "gpl"),
    "LGPL-*": ("gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl"),
    "AGPL-*": ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"),
    "GFDL-*": ("gnu free documentation license", "gnu fdl", "gfdl"),
    "Apache-*": ("apache license", "apache software license", "apache"),
    "MPL-*": ("mozilla public license", "mpl"),
    "EPL-*": ("eclipse public license", "epl"),
    "BSL-*": ("boost software license",),
    "CC0-*": ("creative commons zero", "cc0", "cc zero"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd license"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "BSD": ("bsd",),
    "MIT": ("mit", "expat license"),
    "ISC": ("isc",),
    "Zlib": ("zlib",),
    "Unlicense": ("unlicense",),
}
# The terms of Creative Commons licences, short and long.
CC_TERMS = {"BY": ("by", "attribution"), "NC": ("nc", "non commercial"), "SA": ("sa", "sharealike", "share alike"),
            "ND": ("nd", "noderivatives", "no derivatives", "noderivs", "no derivs")}
for _terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    NAMES[f"CC-{_terms}-*"] = tuple(" ".join(name) for name in product(("cc", "creative commons"), *[CC_TERMS[t] for t in _terms.split("-")]))
LICENSE_OF = {name: license_id for license_id, names in NAMES.items() for name in names}
# A name (1) with its major (2) and minor (3) version, the longest name first.
NAME = (rf"\b({'|'.join(sorted(LICENSE_OF, key=len, reverse=True))})"
        r"(?:(?: license)?(?: version| v|v)? ?([0-9])(?: ([0-9]))?)?(?![\p{L}\p{N}])")
_GRANTED = "licensed|released|distributed|redistributed|published|available|provided|shared|offered|covered|issued|modify it|used"
# What a notice says before the names, which may be several: "under the terms of the MIT or Apache license".
# The repeats are possessive, so that Java runs them in a loop, however long a line is.
NOTICE = (rf"(?:\b(?:{_GRANTED}) (?:under|by)|\bsubject to|\bgoverned by|\blicense identifier|^license)"
          rf"(?:(?: (?:the|a|an|terms?|conditions|of|and|or|either|both|license)\b)*+ {NAME})++")
# Lines without these words hold no notice.
_MAY_NAME = rf"(?i)licen[cs]e|\b(?:{_GRANTED})\s+(?:under|by)\b|subject to|governed by"
# Headings under which the short licence texts are common; each text is known without one too.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "Zlib": ("zlib License", "The zlib License"),
}
# Spellings that licence texts use for the same word.
EQUIVALENTS = {
    "https": "http", "acknowledgement": "acknowledgment", "copyright owner": "copyright holder", "favour": "favor", "fulfilment": "fulfillment",
    "licence": "license", "merchantibility": "merchantability", "noncommercial": "non commercial", "organisation": "organization",
    "per cent": "percent", "recognise": "recognize", "sub license": "sublicense", "whilst": "while", "wilful": "willful",
}

# Lines that say who owns a text: a copyright sign, or the word before a sign, a year, a
# placeholder or a name.  A sentence that wraps before "copyright notice" is none, nor is
# an item (c) of a list.
OWNER_LINE = (
    r"(?m)^[^\w\n©(]*+(?:©"
    r"|\((?i:c)\)[ \t]*+(?:(?i:copyright)\b|©|[0-9<\[{]|(?!(?i:you|under|any|an?|if|to|for|in|all)\b)(?:\p{Lu}(?:[\w'-]{0,3}\.|[\w'-]*+(?!\.))[ \t,]*+){2,}+$)"
    r"|(?i:copyright)\b[ \t:,-]*+(?:(?i:\(c\)|by\b)|©|[0-9<\[{]"
    r"|(?!(?i:notice|holder|owner|licen[cs]e|laws?\b|and\b|or\b|on\b|in\b|of\b|to\b|is\b|as\b|if\b|for\b|that\b|the software"
    r"|statement|disclaimer|interest|permission|treat|claim|status|material|act\b|protection|rights?\b))\p{Lu})"
    r"|(?i:all rights reserved)[^\w\n]*+$).*$")


def _words(text: Column) -> Column:
    """The text in lower case, with one blank for every run of other characters than
    letters and digits, and one spelling for each word."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENTS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def canonical(text: Column) -> Column:
    """The words of the text without copyright lines."""
    return _words(F.regexp_replace(text, OWNER_LINE, " "))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for texts without letters or digits."""
    return once(canonical(text), lambda words: F.when(words != "", F.sha2(words, 256)))


def known_texts(spark: SparkSession) -> DataFrame:
    """``license, license_digest`` of the licence texts that come with the library, each
    under its usual headings and without the appendix on how to apply it."""
    texts = []
    for file in files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            name, text = file.name.removesuffix(".txt"), file.read_text()
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            body = text.removeprefix(f"{name} License\n")
            texts += [(name, t) for t in {text, terms, terms + end, body, *[f"{h}\n{body}" for h in HEADINGS.get(name, ())]}]
    return spark.createDataFrame(texts, "license string, text string").select("license", digest(F.col("text")).alias("license_digest"))


def _named(line: Column) -> Column:
    """The licences that the notices in a line name."""
    names = F.flatten(F.transform(F.regexp_extract_all(_words(line), F.lit(NOTICE), F.lit(0)),
                                  lambda notice: F.regexp_extract_all(notice, F.lit(NAME), F.lit(0))))
    ids = F.create_map(*[F.lit(value) for pair in LICENSE_OF.items() for value in pair])

    def license_id(name: Column) -> Column:
        part = lambda i: F.regexp_extract(name, NAME, i)
        version = F.when(part(2) == "", "").otherwise(F.concat(F.lit("-"), part(2), F.lit("."), F.when(part(3) == "", "0").otherwise(part(3))))
        return F.replace(F.try_element_at(ids, part(1)), F.lit("-*"), version)

    return F.transform(names, license_id)


def scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_digest, license, notices`` for every row: the known licence whose
    text the whole text is, or null, and the licences its lines name, each once.

    ``known`` has one row per licence text (``license, license_digest``).  Null and empty
    texts have no digest, no licence and no notices."""
    lines = F.filter(F.split(F.coalesce(text_col, F.lit("")), r"\R"), lambda line: line.rlike(_MAY_NAME))
    notices = F.array_distinct(F.flatten(F.transform(lines, _named)))
    found = docs.select(F.col(id_col), digest(F.col(text_col)).alias("text_digest"), notices.alias("notices"))
    return (found.join(known.dropDuplicates(["license_digest"]), F.col("text_digest") == F.col("license_digest"), "left")
            .select(id_col, "text_digest", "license", "notices"))
