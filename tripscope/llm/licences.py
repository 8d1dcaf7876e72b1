"""Licence scan: look up canonical digests of texts among those of known licences.

Spelling, case, punctuation, line breaks and copyright lines differ between copies
of one licence. Once these are evened out, equal licences have equal digests. Whole
documents are looked up, and every line, for notices that name a licence.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.licence_texts import END_OF_TERMS, HEADERS, LICENCES, NAMES, NOTICES, TITLES
from tripscope.sources.tables import load_table

# Spellings that licence readers treat as equal.
SAME_WORDS = {
    "licence": "license", "sub-license": "sublicense", "sub license": "sublicense", "acknowledgement": "acknowledgment",
    "judgement": "judgment", "non-commercial": "noncommercial", "copyright owner": "copyright holder",
    "per cent": "percent", "favour": "favor", "analogue": "analog", "https://": "http://",
}
# Lines with a copyright, and numbers of list items; bullets go with the punctuation.
_NOT_TERMS = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[ \t:]*(?=\(c\)|©|\d{4}|[<\[])|\(c\)(?!\s+neither the name)|©)[^\n]*$|^\W*all rights reserved\W*$"
              r"|^[ \t]*\(?(?:\d{1,2}|[a-z])[.)][ \t]+")
# Where terms name their copyright holder, before and after the name; most texts say "the copyright holder(s)".
HOLDERS = [("neither the name of", "nor the names of its contributors"), ("is provided by", "and contributors as is"),
           ("in no event shall", "or contributors be liable")]


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, list markers, punctuation and holders' names, with one spelling of each word.

    Line feeds stay.
    """
    plain = F.regexp_replace(F.lower(text), _NOT_TERMS, "")
    plain = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SAME_WORDS.items(), plain)
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    spaced = [tuple(words.replace(" ", r"\s+") for words in pair) for pair in HOLDERS]
    unnamed = reduce(lambda t, pair: F.regexp_replace(t, rf"({pair[0]})\s[\p{{L}}\p{{N}}\s]{{1,200}}?\s({pair[1]})", "$1 $2"), spaced, plain)
    return F.when(plain.contains("contributors"), unnamed).otherwise(plain)


def _with_header_lines(canonical_text: Column) -> Column:
    """Put what a standard file header says of its licence on a line of its own."""
    return reduce(lambda t, words: F.regexp_replace(t, words.replace(" ", r"\s+") + r"\b", f"\n{words}\n"), HEADERS, canonical_text)


def _whole(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``digest, known`` of licence texts, with and without a title, of notices such as "Released under the ... License", and of file headers.

    A title on its own is a notice too, unless several licences go by it.
    """
    texts = list((texts or LICENCES).items())
    texts += [(licence, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for licence, text in texts if END_OF_TERMS in text]
    texts += [(licence, f"{title}\n{text}") for licence, text in texts for title in TITLES.get(licence, [])]
    uses = Counter(title for titles in TITLES.values() for title in titles)
    titles = [(licence, title) for licence, titles in TITLES.items() for title in titles if uses[title] == 1]
    notices = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    headers = [(licence, words) for words, licence in HEADERS.items()]
    rows = spark.createDataFrame([*texts, *titles, *notices, *headers], "known string, text string")
    return rows.select(_whole(canonical(F.col("text"))).alias("digest"), "known").dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """Licences in every document: ``doc_id, licence, notices, digest``.

    ``licence`` is the known licence that the entire text is, or null. ``notices``
    lists the licences that single lines name, each once, in order of their ids.
    Null and empty texts match nothing. Texts of any length are read whole; every row is
    judged by its own text, whatever its id, and other columns are ignored.
    """
    known = known_licences(docs.sparkSession, texts)  # a row for each known text
    of_line = {row["digest"]: row["known"] for row in known.collect()}
    lines = F.array_distinct(F.split(_with_header_lines(F.col("plain")), "\n"))
    named = F.filter(F.transform(lines, lambda line: F.sha2(F.trim(line), 256)), lambda digest: digest.isin(list(of_line)))
    names = F.create_map(*(F.lit(x) for pair in of_line.items() for x in pair))
    return (docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("plain"))
            .select("doc_id", _whole(F.col("plain")).alias("digest"), named.alias("named"))
            .join(F.broadcast(known), "digest", "left")
            .select("doc_id", F.col("known").alias("licence"),
                    F.array_sort(F.array_distinct(F.transform("named", lambda digest: names[digest]))).alias("notices"), "digest"))


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents of the ``documents`` table are or name."""
    return scan_licences(load_table(spark, tables_dir, "documents"))
