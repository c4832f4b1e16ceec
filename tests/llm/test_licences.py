"""Tests for licence scanning against a brute-force comparison of every passage and window with every template."""

import random
import re
from collections import namedtuple
from itertools import accumulate, pairwise

from shoptrail.llm.licence_templates import TEMPLATES
from shoptrail.llm.licences import scan_licences
from shoptrail.llm.queries import document_licences
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    read_parquet_rows,
)
from tests.support.results import assert_same_rows, get_executed_plan, rows


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


TEMPLATE_BIGRAMS = [
    (licence, set(pairwise(tokenize(text))), len(tokenize(text)))
    for licence, text in TEMPLATES
]

Finding = namedtuple("Finding", "match weight template start end")


def find_licence_matches(words, start, end, templates):
    bigrams = set(pairwise(words[start:end]))
    for name, template, _ in templates:
        if (
            dice := 2 * len(bigrams & template) / (len(bigrams) + len(template))
        ) >= 0.8:
            yield Finding(
                (dice, len(template), name),
                len(bigrams & template) * dice,
                template,
                start,
                end,
            )


def matches_conflict(left, right):
    templates_similar = 2 * len(left.template & right.template) > min(
        len(left.template), len(right.template)
    )
    return templates_similar and right.start < left.end and left.start < right.end


def outranks(left, right):
    return (left.weight, left.match) > (right.weight, right.match) and matches_conflict(
        left, right
    )


def reference_licence_scan(doc_id, text):
    words, passage_matches, window_matches = tokenize(text), [], []
    for passages in ([text], text.split("\n"), re.split(r"\n\s*\n", text)):
        for start, end in pairwise(
            accumulate((len(tokenize(passage)) for passage in passages), initial=0)
        ):
            passage_matches += sorted(
                find_licence_matches(words, start, end, TEMPLATE_BIGRAMS)
            )[-1:]
    doc_bigrams = set(pairwise(words))
    for name, template, length in TEMPLATE_BIGRAMS:
        if 2 * len(template & doc_bigrams) >= len(template):
            for start in range(len(words) - length + 1):
                for candidate in find_licence_matches(
                    words, start, start + length, [(name, template, length)]
                ):
                    matched_positions = [
                        i
                        for i in range(start, candidate.end - 1)
                        if (words[i], words[i + 1]) in template
                    ]
                    window_matches.append(
                        candidate._replace(
                            start=matched_positions[0], end=matched_positions[-1] + 2
                        )
                    )
    best_per_template = [
        m
        for m in window_matches
        if not any(
            m.template == other.template and outranks(other, m)
            for other in window_matches
        )
    ]
    best_windows = [
        m
        for m in best_per_template
        if not any(outranks(other, m) for other in best_per_template)
    ]
    extra_matches = [
        m
        for m in best_windows
        if not any(matches_conflict(m, other) for other in passage_matches)
    ]
    matches = [candidate.match for candidate in passage_matches + extra_matches]
    dice, _, licence = max(matches, default=(None, None, None))
    return doc_id, licence, dice, sorted({name for *_, name in matches})


def test_corpus_scan_matches_reference_and_runs_in_jvm(spark, corpus):
    result_df = document_licences(spark, corpus)
    expected = [
        reference_licence_scan(*row)
        for row in sorted(read_parquet_rows(corpus, "documents", "doc_id", "text"))
    ]
    assert_same_rows(rows(result_df), expected)
    assert len({row[1] for row in expected}) > 4
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|RDD", get_executed_plan(result_df)
    )


def test_pruning_keeps_matches_near_threshold(spark):
    rng = random.Random(2)
    tokenized_templates = [text.split() for _, text in TEMPLATES * 3]
    edited = [
        " ".join(apply_random_edits(rng, words, rng.randrange(len(words) // 5 + 2)))
        for words in tokenized_templates
    ]
    truncated = [
        " ".join(words[: len(words) * percent // 100])
        for words in tokenized_templates[:12]
        for percent in (60, 68, 75)
    ]
    embedded = [f"Some title\n{text}\nAnd more, far from it." for _, text in TEMPLATES]
    texts = list(enumerate(edited + truncated + embedded))
    assert_same_rows(
        rows(scan_licences(documents(spark, texts))),
        [reference_licence_scan(*row) for row in texts],
    )


def test_detects_multi_paragraph_licence_header_in_long_document(spark):
    body = " ".join(random_words(random.Random(3), 2000))
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    bsd_2_clause, bsd_3_clause = (
        " ".join(longest_templates[f"BSD-{clauses}-Clause"].split())
        for clauses in (2, 3)
    )
    break_patterns = (r" (?=THIS SOFTWARE IS)", r" (?=[123]\. |THIS SOFTWARE IS)")
    texts = [
        re.sub(pattern, "\n\n", licence_text) + f"\n\n{body}"
        for pattern in break_patterns
        for licence_text in (bsd_2_clause, bsd_3_clause)
    ]
    assert rows(
        scan_licences(documents(spark, enumerate(texts))).select("doc_id", "licences")
    ) == [
        (0, ["BSD-2-Clause"]),
        (1, ["BSD-3-Clause"]),
        (2, ["LicenseRef-BSD"]),
        (3, ["BSD-3-Clause", "LicenseRef-BSD"]),
    ]


def test_detects_notices_embedded_in_text(spark):
    # These notices and their copyright holder are fictional.
    filler = " ".join(random_words(random.Random(4), 300))
    copyright_notice = "Copyright 2024 Acme Inc. All rights reserved."
    bsd = " ".join(
        max(
            (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
        ).split()
    )
    cases = {
        copyright_notice: ["LicenseRef-All-Rights-Reserved"],
        f"{filler} released under the\nMIT License {filler}": ["MIT"],
        f"{filler} This work is licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        f"Licensed under CC BY 4.0\n{filler} licensed under CC BY-NC 4.0 {filler}": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        f"{filler} {bsd.replace('endorse', 'indorse')} {filler}": ["BSD-3-Clause"],
        f"{copyright_notice} {bsd}": ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        "Licensed under CC BY 4.0. Licensed under CC BY-NC-SA 4.0. "
        + filler: ["CC-BY-4.0", "CC-BY-NC-SA-4.0"],
        f"All rights {filler} rights reserved": [],
    }
    result_df = scan_licences(documents(spark, enumerate(cases)))
    assert rows(result_df.select("doc_id", "licences")) == list(
        enumerate(cases.values())
    )


def test_pruning_keeps_window_matches_near_threshold(spark):
    rng = random.Random(5)
    tokenized_templates = [text.split() for _, text in TEMPLATES * 2]
    edited = [
        apply_random_edits(rng, words, rng.randrange(len(words) // 5 + 2))
        for words in tokenized_templates
    ]
    embedded = [
        [
            *random_words(rng, rng.randrange(40)),
            *words,
            *random_words(rng, rng.randrange(40)),
        ]
        for words in edited
    ]
    texts = list(enumerate(map(" ".join, embedded)))
    assert_same_rows(
        rows(scan_licences(documents(spark, texts))),
        [reference_licence_scan(*row) for row in texts],
    )


def test_handles_edge_cases_and_ties(spark):
    templates = [
        ("A", "use it freely"),
        ("B", "Use it, freely!"),
        ("C", "word"),
        ("D", ""),
    ]
    texts = [
        (1, None),
        (2, ""),
        (3, "word"),
        (4, "filler text " * 200_000 + "\nUSE IT FREELY"),
    ]
    texts.append((None, "use it freely"))
    assert rows(scan_licences(documents(spark, texts * 2), templates)) == [
        *[(doc_id, None, None, []) for doc_id in (1, 2, 3)],
        *[(doc_id, "B", 1.0, ["B"]) for doc_id in (4, None)],
    ]
    assert rows(scan_licences(documents(spark, texts[2:3]), [])) == [
        (3, None, None, [])
    ]
