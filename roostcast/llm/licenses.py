"""License detection using a positional index of rare words. Matching uses only DataFrame functions and no shuffle.

If a template requires t of its n words, any match must include one of its n - t + 1 rarest words, ranked by
inverse document frequency (IDF) in the corpus. Only those words are indexed. Each occurrence in a document gives
candidate start positions, which are verified by checking the remaining words and key phrases at their offsets.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm.texts import doc_id, text_or_empty

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice. A match requires ``min_share`` of its words in position and every ``[key phrase]`` in full."""

    label: str
    text: str
    min_share: float = 0.7

    def __post_init__(self):
        if not self.words or not 0 < self.min_share <= 1:
            raise ValueError(
                f"The template of {self.label} needs words and a share from 0 to 1"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_places(self) -> list[int]:
        phrases = {
            len(_tokenize(self.text[: match.start()])): match[0]
            for match in re.finditer(r"\[.*?]", self.text)
        }
        return [
            start + offset
            for start, phrase in phrases.items()
            for offset in range(len(_tokenize(phrase)))
        ]

    @property
    def needed(self) -> int:
        return math.ceil(self.min_share * len(self.words))


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


# Standard notices and opening sentences of common public licenses.
TEMPLATES = (
    LicenseTemplate("agpl", "the GNU [Affero General Public License]"),
    LicenseTemplate(
        "apache-2.0", "Licensed under the [Apache] License, Version [2.0]", 0.6
    ),
    LicenseTemplate("apache-2.0", "[Apache License 2.0]"),
    LicenseTemplate("apache-2.0", "[Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution] and use in [source and binary forms], with or without modification",
    ),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0] 1.0 Universal"),
    LicenseTemplate("gpl-2.0", "the GNU [General Public] License, [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "[General Public] License as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseTemplate("gpl-3.0", "the GNU [General Public] License, [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "[General Public] License as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, [modify, and/or distribute] this software for any purpose",
    ),
    LicenseTemplate("lgpl", "the GNU [Lesser General Public License]"),
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "Permission is [hereby granted, free of charge], to any [person obtaining] a copy",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public] License, v. [2.0]", 0.5
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for each row, sorted by 0-based word offset ``start``.

    Each match also has its ``template`` index, ``label`` and ``score``, the matched fraction of the
    template's IDF weight. Which templates match does not depend on the rest of the corpus. Null or
    empty texts have no words and no matches. Duplicate rows and null ids are preserved.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not templates:
        raise ValueError("A scan needs at least one template")
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_df = docs.select(
        doc_id(),
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    idf = inverse_document_frequencies(
        tokenized_df,
        sorted({word for template in templates for word in template.words}),
    )
    words = F.col("words")
    matches = _verify_matches(
        words, _find_candidate_matches(words, templates, idf), templates, idf
    )
    return tokenized_df.select(
        "doc_id", F.size(words).cast("long").alias("n_words"), matches.alias("matches")
    )


def inverse_document_frequencies(
    tokenized_df: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each vocabulary word's smoothed IDF over ``words``. An empty-string sentinel counts the documents."""
    terms = F.array_append(
        F.array_distinct(F.filter("words", lambda word: word.isin(*vocabulary))), ""
    )
    doc_counts = dict(
        tokenized_df.select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int]]]:
    """Map rare words to their (template index, position) postings. Every match hits at least one posting."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = template.words
        ranked_positions = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        for pos in ranked_positions[: len(words) - template.needed + 1]:
            postings[words[pos]].append((template_id, pos))
            if pos in template.key_places:
                break
    return postings


def _find_candidate_matches(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """Return distinct candidates from the rare-word index, encoded as start * template count + template index."""
    postings = build_rare_word_index(templates, idf)
    count = len(templates)
    deltas = [
        [template_id - pos * count for template_id, pos in entries]
        for entries in postings.values()
    ]
    index = F.map_from_arrays(F.lit(list(postings)), F.lit(deltas))
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )
    candidates = F.transform(
        positions,
        lambda pos: F.transform(
            index[words[pos]], lambda delta: pos.cast("long") * count + delta
        ),
    )
    return F.sort_array(F.array_distinct(F.flatten(candidates)))


def _verify_matches(
    words: Column,
    candidates: Column,
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
) -> Column:
    num_templates = F.lit(len(templates))
    lookup = F.array(*(_template_to_struct(template, idf) for template in templates))

    def compute_hits(candidate: Column) -> Column:
        template_id = F.pmod(candidate, num_templates).cast("int")
        start = F.floor(candidate / num_templates).cast("int")
        hits = F.transform(
            lookup[template_id]["words"],
            lambda word, pos: word.eqNullSafe(F.get(words, start + pos)),
        )
        return F.struct(
            template_id.alias("number"),
            start.alias("start"),
            hits.alias("hits"),
            lookup[template_id].alias("of"),
        )

    def is_valid_match(match: Column) -> Column:
        has_enough_hits = (
            F.size(F.array_remove(match["hits"], False)) >= match["of"]["needed"]
        )
        return has_enough_hits & F.forall(
            match["of"]["key_places"], lambda pos: match["hits"][pos]
        )

    def score_match(match: Column) -> Column:
        missed_weights = F.zip_with(
            match["hits"],
            match["of"]["weights"],
            lambda hit, weight: (~hit).cast("int") * weight,
        )
        return F.struct(
            F.greatest(match["start"], F.lit(0)).cast("long").alias("start"),
            match["number"].alias("template"),
            match["of"]["label"].alias("label"),
            F.aggregate(
                missed_weights, F.lit(1.0), lambda score, weight: score - weight
            ).alias("score"),
        )

    return F.transform(
        F.filter(F.transform(candidates, compute_hits), is_valid_match), score_match
    )


def _template_to_struct(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    weights = [idf[word] for word in template.words]
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(template.words).alias("words"),
        F.lit([weight / sum(weights) for weight in weights]).alias("weights"),
        F.lit(template.key_places).cast("array<int>").alias("key_places"),
        F.lit(template.needed).alias("needed"),
    )
