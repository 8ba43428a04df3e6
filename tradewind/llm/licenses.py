"""Detect the licence of every file in a directory tree, from its own notices or licence files in ancestor directories.

A notice is a run of consecutive lines, anywhere in the text, made up mostly of words from the template vocabulary. It
is matched against the templates as a whole, by paragraph, by line and by sentence, using cosine similarity of sparse
unigram and bigram TF-IDF vectors. Matches that reach the threshold are weighted by passage length, so a licence
outranks one that it only mentions.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tradewind.llm.frames import (
    Texts,
    build_dimension,
    make_text_udf,
    unpack_row,
    with_struct_fields,
)
from tradewind.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

MIN_COSINE = 0.7
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*)?(\.(txt|md|rst|lesser))?$"
_SOURCE_CODE = r"(?i)\.(py|js|ts|java|go|rs|rb|c|cc|cpp|h|sh|json|html)$"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters + string.digits + "\n" else 32
    for b in range(256)
)
_SENTENCE_END = re.compile(rb"[.!?;] +")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Add `license`, its `cosine` similarity and `license_path` (the declaring file) to rows with `path` and `text`.

    A file's own notice takes precedence. Otherwise it inherits from the nearest ancestor directory with a licence file,
    such as LICENSE or COPYING.txt. Multiple licences there are joined by " AND "; a licence file that matches no
    template gives "NOASSERTION" and still overrides those further up. If no licence is found, all three columns are null.

    Paths are split on "/"; empty and "." segments are ignored. A file with a null path inherits nothing, a null text
    has no notice, and rows with the same path are evaluated independently. Ties between templates go to the first.
    """
    match_udf = make_text_udf(
        _TemplateMatcher(templates, min_cosine).notices, "own string, own_cosine double"
    )
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    file_name = try_element_at(segments, lit(-1))
    rows = files.select(
        struct("*").alias("row"),
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("directory"),
        (file_name.rlike(_LICENSE_FILE) & ~file_name.rlike(_SOURCE_CODE)).alias(
            "is_license_file"
        ),
    )
    license_files = with_struct_fields(
        rows.filter("is_license_file"), match_udf("row.text")
    )
    inherited = build_dimension(
        _find_nearest_licenses(
            rows.select("directory").dropna().distinct(),
            _get_declared_licenses(license_files),
        ),
        "directory",
    )

    rows = inherited.attach(
        with_struct_fields(rows, match_udf("row.text")), "left", fact_keys=rows
    )
    notice_columns = {
        "license": col("own"),
        "cosine": col("own_cosine"),
        "license_path": col("row.path"),
    }
    resolved_columns = {
        name: when(col("own").isNotNull(), column).otherwise(col(name))
        for name, column in notice_columns.items()
    }
    return unpack_row(rows.withColumns(resolved_columns), *resolved_columns)


def _get_declared_licenses(license_files: DataFrame) -> DataFrame:
    """Aggregate the distinct licences declared by each directory's licence files, keyed by `ancestor`."""
    license_keys = array_sort(collect_set(coalesce("own", lit(UNRECOGNISED))))
    return license_files.groupBy(col("directory").alias("ancestor")).agg(
        array_join(license_keys, " AND ").alias("license"),
        F.min("own_cosine").alias("cosine"),
        F.min("row.path").alias("license_path"),
    )


def _find_nearest_licenses(
    directories: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Join each distinct directory with all its ancestors at once, and keep the deepest that declares a licence."""
    depths = directories.select(
        "directory", explode(sequence(lit(0), size("directory"))).alias("depth")
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestors = build_dimension(declared_licenses, "ancestor").attach(ancestors)
    deepest = max_by(struct("license", "cosine", "license_path"), "depth")
    return (
        ancestors.groupBy("directory")
        .agg(deepest.alias("deepest"))
        .select("directory", "deepest.*")
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase, replace punctuation with spaces and standardise the spelling of "license", preserving byte offsets."""
    return text.translate(_NORMALIZATION_TABLE).lower().replace(b"licenc", b"licens")


def _count_terms(words: list[bytes]) -> Counter:
    return Counter([*words, *pairwise(words)])


class _TemplateMatcher:
    """An inverted index over the templates' normalised TF-IDF vectors. Document frequency is counted per licence."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        self.keys = [key for key, _ in templates]
        self.min_cosine = min_cosine
        term_counts = [
            _count_terms(_normalize_text(text.encode()).split())
            for _, text in templates
        ]
        doc_freq = Counter(
            term
            for _, term in {
                (key, term)
                for key, terms in zip(self.keys, term_counts)
                for term in terms
            }
        )
        self.unseen_idf = 1 + math.log(1 + len(set(self.keys)))
        self.idf = {
            term: self.unseen_idf - math.log(1 + count)
            for term, count in doc_freq.items()
        }
        self.vocabulary = {term for term in doc_freq if isinstance(term, bytes)}

        postings = defaultdict(list)
        for template_index, terms in enumerate(term_counts):
            for term, weight in self._unit_vector(terms).items():
                postings[term].append((template_index, weight))
        self.postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def notices(self, texts: Texts) -> Iterator[tuple]:
        """Yield each text's best licence match and cosine similarity. "All rights reserved" is only a fallback."""
        for text in texts:
            matches = [
                (*match, len(words))
                for words in self._passages(text)
                if (match := self._closest(words))
            ]
            yield max(
                matches,
                key=lambda m: (m[0] != ALL_RIGHTS_RESERVED, m[2] * m[1], m[0]),
                default=(None, None),
            )[:2]

    def _unit_vector(self, terms: Counter) -> dict:
        weights = [
            (1 + math.log(count)) * self.idf.get(term, self.unseen_idf)
            for term, count in terms.items()
        ]
        norm = math.hypot(*weights)
        return {
            term: weight / norm
            for term, weight in zip(terms, weights)
            if term in self.idf
        }

    def _closest(self, words: tuple[bytes, ...]) -> tuple[str, float] | None:
        vector = self._unit_vector(_count_terms(words))
        if math.hypot(*vector.values()) < self.min_cosine:
            return None
        cosines = np.zeros(len(self.keys))
        for term, weight in vector.items():
            template_indices, template_weights = self.postings[term]
            cosines[template_indices] += weight * template_weights
        best = cosines.round(9).argmax()
        return (
            (self.keys[best], round(cosines[best], 9))
            if cosines[best] >= self.min_cosine
            else None
        )

    def _passages(self, text: bytes) -> set[tuple[bytes, ...]]:
        lines = zip(
            text.split(b"\n"), map(bytes.split, _normalize_text(text).split(b"\n"))
        )
        passages = set()
        for is_notice, notice_lines in groupby(
            lines, lambda line: self._is_familiar(line[1])
        ):
            if is_notice:
                raw_lines, notice_lines = zip(*notice_lines)
                paragraphs = [
                    list(paragraph)
                    for has_words, paragraph in groupby(notice_lines, bool)
                    if has_words
                ]
                sentences = [
                    _normalize_text(part).split()
                    for line in raw_lines
                    for part in _SENTENCE_END.split(line)
                ]
                flattened = (
                    [word for line in block for word in line]
                    for block in [notice_lines, *paragraphs]
                )
                passages.update(map(tuple, [*flattened, *notice_lines, *sentences]))
        return passages - {()}

    def _is_familiar(self, words: list[bytes]) -> bool:
        return 2 * sum(map(self.vocabulary.__contains__, words)) >= len(words)
