"""Detect each file's licence from a notice in its text, falling back to the nearest licence file up the folder tree.

Templates and token windows are represented as sparse TF-IDF vectors of unigrams and bigrams, and compared by cosine
similarity. A window has the same length as its template and can start anywhere in a file, so headers, footers and
licence texts are all detected, regardless of comment markers or line breaks. IDF weights are computed over the
licences, so a match depends only on the file and the templates.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.batches import with_kernel_columns, repartition_if_small
from starloom.llm.license_templates import PROPRIETARY, TEMPLATES
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import stash
from starloom.plans.steps import add_columns, first_row_per_group, aggregate_by

MIN_COSINE = 0.8
ROUNDING_TOLERANCE = 1e-9

# Matches version numbers and lowercase words.
TOKEN_PATTERN = re.compile(rb"[0-9]+(?:\.[0-9]+)+|[a-z0-9]+")
LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[cs]e|copying)([-_.][^/]*)?\z"
SOURCE_FILE_PATTERN = r"(?i)\.(py|js|ts|java|go|rs|rb|php|c|cc|cpp|h|cs)\z"

NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "cosine": pa.float64(),
        "first": pa.int32(),
        "end": pa.int32(),
    }
)
NOTICES_FIELD = (
    "notices array<struct<license: string, cosine: double, first: int, end: int>>"
)


class Notice(NamedTuple):
    """A licence match spanning the tokens from `first` (inclusive) to `end` (exclusive)."""

    license: str
    cosine: float
    first: int
    end: int


class TemplateIndex:
    """TF-IDF template vectors, with inverted indexes from terms to weights and from anchor words to positions."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_cosine: float = MIN_COSINE,
    ):
        self.min_cosine = min_cosine
        self.licenses = [license_id for license_id, _ in templates]
        self.tokens = [tokenize(text.encode()) for _, text in templates]
        term_license_pairs = {
            (term, license_id)
            for license_id, tokens in zip(self.licenses, self.tokens)
            for term in _terms(tokens)
        }
        self.unseen_weight = 1 + math.log(1 + len(set(self.licenses)))
        self.weights = {
            term: self.unseen_weight - math.log(1 + doc_freq)
            for term, doc_freq in Counter(t for t, _ in term_license_pairs).items()
        }
        self.vectors = [self.vector(tokens) for tokens in self.tokens]
        self.telling = {
            term for vector in self.vectors for term in self._telling_terms(vector)
        }
        self.postings = defaultdict(list)
        self.places = defaultdict(list)
        for template_id, tokens in enumerate(self.tokens):
            for term, weight in self.vectors[template_id].items():
                self.postings[term].append((template_id, weight))
            anchors = self._cues(template_id)
            for position, token in enumerate(tokens):
                if token in anchors:
                    self.places[token].append((template_id, position))

    def vector(self, tokens: Sequence[bytes]) -> dict[tuple, float]:
        """Return the L2-normalised TF-IDF vector of a token sequence."""
        tfidf = {
            term: term_freq * self.weights.get(term, self.unseen_weight)
            for term, term_freq in _terms(tokens).items()
        }
        norm = math.hypot(*tfidf.values())
        return {term: weight / norm for term, weight in tfidf.items()}

    def notices(self, text: bytes) -> list[Notice]:
        """Return licence matches in text order, resolving overlaps by highest similarity, then longest span."""
        tokens = tokenize(text)
        if not (candidates := self._within_reach(tokens)):
            return []
        anchor_hits = (
            (position, self.places[token])
            for position, token in enumerate(tokens)
            if token in self.places
        )
        alignments = {
            (template_id, position - offset)
            for position, postings in anchor_hits
            for template_id, offset in postings
            if template_id in candidates
        }
        matches = []
        for template_id, start in alignments:
            first, end = max(start, 0), min(
                start + len(self.tokens[template_id]), len(tokens)
            )
            template_vector = self.vectors[template_id]
            cosine = sum(
                weight * template_vector.get(term, 0)
                for term, weight in self.vector(tokens[first:end]).items()
            )
            if cosine >= self.min_cosine:
                matches.append(
                    Notice(self.licenses[template_id], round(cosine, 9), first, end)
                )
        selected = []
        is_covered = np.zeros(len(tokens), bool)
        for match in sorted(matches, key=lambda m: (-m.cosine, m.first - m.end, m)):
            if not is_covered[match.first : match.end].any():
                is_covered[match.first : match.end] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """Return the notices in each text. Texts with no prefilter term cannot match, so they are not tokenized."""
        pattern = (
            f"(^|[^a-z])({'|'.join(sorted(map(_build_term_pattern, self.telling)))})"
        )
        candidate_mask = (
            pc.match_substring_regex(texts, pattern, ignore_case=True)
            .fill_null(False)
            .to_pylist()
        )
        notices_per_text = [
            self.notices(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return [pa.array(notices_per_text, pa.list_(NOTICE_TYPE))]

    def _within_reach(self, tokens: Sequence[bytes]) -> set[int]:
        """Return the IDs of candidate templates whose cosine upper bound meets the threshold.

        The bound is the norm of the template vector restricted to the terms present in the text.
        """
        squared_norms = [0.0] * len(self.vectors)
        for term in self.postings.keys() & _terms(tokens).keys():
            for template_id, weight in self.postings[term]:
                squared_norms[template_id] += weight * weight
        return {
            template_id
            for template_id, squared_norm in enumerate(squared_norms)
            if squared_norm + ROUNDING_TOLERANCE >= self.min_cosine**2
        }

    def _telling_terms(self, vector: dict[tuple, float]) -> Iterator[tuple]:
        """Yield a template's prefilter terms, at least one of which must occur in any matching text.

        Bigrams come first because they are more selective than unigrams.
        """
        remaining = sorted(
            vector, key=lambda term: (len(term), sum(map(len, term)) * vector[term])
        )
        while (
            remaining
            and math.hypot(*map(vector.get, remaining)) + ROUNDING_TOLERANCE
            >= self.min_cosine
        ):
            yield remaining.pop()

    def _cues(self, template_id: int) -> set[bytes]:
        """Select a template's anchor words by prefix filtering (Bayardo, Ma & Srikant 2007).

        A window must contain at least one anchor to reach the threshold. Long words are preferred because they are
        less likely to occur by chance.
        """
        anchors, vector = set(), self.vectors[template_id]
        for word in sorted(
            set(self.tokens[template_id]),
            key=lambda word: (-len(word) * self.weights[word,], word),
        ):
            if (
                math.hypot(
                    *(
                        weight
                        for term, weight in vector.items()
                        if anchors.isdisjoint(term)
                    )
                )
                < self.min_cosine
            ):
                break
            anchors.add(word)
        return anchors


def tokenize(text: bytes) -> list[bytes]:
    """Split text into lowercase tokens, normalising the spelling "licence" to "license"."""
    return TOKEN_PATTERN.findall(text.lower().replace(b"licence", b"license"))


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence of each file (path, text).

    A file's own licence comes from its first notice; "all rights reserved" applies only if there is no other kind.
    A file with no notice inherits from the nearest folder, its own or an ancestor, that contains a recognised licence
    file such as LICENSE or COPYING. If there are several, they are ranked by highest similarity, then by path. If a
    nearer folder has only licence files that match no template, the inherited licence may not apply (e.g. to vendored
    code). `unrecognised_file` then gives the nearest such file, so it can be reviewed or its folder excluded.

    Returns every input row, including duplicates, with `text` dropped and these columns added or overwritten:
    `notices`, `license`, `cosine` (the match similarity), `inherited_from` (the licence file's path) and
    `unrecognised_file`. `license` is null if none is found. Null or empty text has no notices, and a file with a null
    path neither inherits nor propagates a licence. Texts are never truncated. Empty input produces an empty result.
    """
    inputs = repartition_if_small(
        files.drop("license", "cosine", "inherited_from", "unrecognised_file")
    )
    scanned = with_kernel_columns(
        inputs, TemplateIndex(templates, min_cosine).scan, NOTICES_FIELD
    )
    file_licenses = stash(
        scanned.selectExpr(
            "struct(*) AS row",
            f"coalesce(get(filter(notices, n -> n.license != '{PROPRIETARY}'), 0), get(notices, 0)) AS own",
            "left(path, length(path) - length(substring_index(path, '/', -1))) AS folder",
        )
    )
    is_license_file = f"row.path RLIKE r'{LICENSE_FILE_PATTERN}' AND row.path NOT RLIKE r'{SOURCE_FILE_PATTERN}'"
    folder_licenses = first_row_per_group(
        file_licenses.filter(is_license_file),
        ["folder"],
        "own.cosine DESC NULLS LAST, row.path, own.license",
    ).selectExpr("folder AS ancestor", "own AS inherited", "row.path AS license_file")

    folders = add_columns(
        file_licenses.select("folder").dropna().distinct(), steps="split(folder, '/')"
    )
    ancestors = add_columns(
        folders.selectExpr("*", "explode(sequence(0, size(steps) - 1)) AS depth"),
        ancestor="array_join(slice(steps, 1, depth) || array(''), '/')",
    )
    inherited_licenses = aggregate_by(
        join_group_summary(ancestors.drop("steps"), folder_licenses, ["ancestor"]),
        ["folder"],
        inherited="max_by(inherited, depth) FILTER (WHERE inherited IS NOT NULL)",
        license_file="max_by(license_file, depth) FILTER (WHERE inherited IS NOT NULL)",
        unrecognised="max_by(if(inherited IS NULL, license_file, NULL), depth)",
    )
    return join_group_summary(
        file_licenses, inherited_licenses, ["folder"], "left"
    ).selectExpr(
        "row.*",
        "coalesce(own, inherited).license AS license",
        "coalesce(own, inherited).cosine AS cosine",
        "if(own IS NULL, license_file, NULL) AS inherited_from",
        "if(own IS NULL, unrecognised, NULL) AS unrecognised_file",
    )


def _build_term_pattern(term: Sequence[bytes]) -> str:
    """Build a regex matching any written form of a term. The trailing separator is optional only after a version."""
    token_patterns = (
        re.escape(token.decode())
        + ("[^a-z0-9]*" if b"." in token else "([^a-z0-9]+|$)")
        for token in term
    )
    return "".join(token_patterns).replace("license", "licen[cs]e")


def _terms(tokens: Sequence[bytes]) -> Counter:
    return Counter([*zip(tokens), *zip(tokens, tokens[1:])])
