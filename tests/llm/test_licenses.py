import random

import pyarrow as pa
import pytest

from starloom.llm.license_templates import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    GNU_HEADER,
    MIT_GRANT,
    PROPRIETARY,
    TEMPLATES,
)
from starloom.llm.licenses import Notice, TemplateIndex, scan_licenses
from tests.llm import corpus
from tests.support.compare import collect_rows

INDEX = TemplateIndex()


def detect_licenses(text):
    return [
        notice["license"]
        for notice in INDEX.scan(pa.array([text.encode()]))[0][0].as_py()
    ]


def test_every_template_is_detected_inside_a_wrapped_comment():
    for name, template in TEMPLATES:
        wrapped = template.upper().replace(" ", "\n * ", 3)
        assert detect_licenses(
            f"{corpus.generate_text(0, 30)}\n/* {wrapped} */\n{corpus.generate_text(1, 30)}"
        ) == [name]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Distributed under the MIT licence.", ["MIT"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (
            MIT_GRANT.replace("this software", "this font").replace(
                "free of charge, ", ""
            ),
            ["MIT"],
        ),
        (
            BSD_GRANT.format(
                BSD_THIRD_CLAUSE.replace("the copyright holder", "Example Inc")
            ),
            ["BSD-3-Clause"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License",
            ["CC-BY-SA-3.0"],
        ),
        ("GNU Library General Public Licence\n\nVersion 2, June 1991", ["LGPL-2.0"]),
        (
            GNU_HEADER.format("General", "1").replace(
                " of the License", ", or any later version"
            ),
            ["GPL-1.0"],
        ),
        ("They studied under the MIT professor who had lost a driving license.", []),
        ("All tables are reserved. Know your rights!", []),
    ],
)
def test_reworded_notices_match_and_unrelated_text_does_not(text, expected):
    assert detect_licenses(text) == expected


def test_passage_without_indexed_keywords_cannot_match():
    rng = random.Random(0)
    for template_id, (tokens, vector) in enumerate(zip(INDEX.tokens, INDEX.vectors)):
        unindexed_tokens = [
            token
            for token in tokens
            if all(
                other_id != template_id for other_id, _ in INDEX.places.get(token, ())
            )
        ]
        for passage in (
            unindexed_tokens,
            rng.sample(unindexed_tokens, len(unindexed_tokens) // 2),
        ):
            assert (
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in INDEX.vector(passage).items()
                )
                < 0.8
            )


def test_pruning_texts_and_templates_does_not_change_notices(monkeypatch):
    rng = random.Random(1)
    partial_templates = [
        b" ".join(word for word in tokens if rng.random() > 0.12)
        for tokens in INDEX.tokens
    ]
    texts = [b" and ".join(rng.sample(partial_templates, 2)) for _ in range(60)]
    actual = [
        [Notice(**notice) for notice in notices]
        for notices in INDEX.scan(pa.array(texts))[0].to_pylist()
    ]
    monkeypatch.setattr(INDEX, "_within_reach", lambda _: range(len(TEMPLATES)))
    assert actual == list(map(INDEX.notices, texts)) and any(actual) and not all(actual)


def test_files_inherit_from_the_nearest_license_file(spark):
    gpl = "This program " + GNU_HEADER.format("General", "3")
    files = [
        ("LICENSE", "Copyright 2020. All rights reserved.\n" + MIT_GRANT, "MIT", None),
        ("a.py", "print(1)", "MIT", "LICENSE"),
        ("a.py", "print(1)", "MIT", "LICENSE"),
        ("lib/COPYING.txt", gpl, "GPL-3.0", None),
        ("lib/licence", "Released under the ISC License", "ISC", None),
        ("lib/deep/LICENSE", "see elsewhere", "GPL-3.0", "lib/COPYING.txt"),
        ("lib/deep/er/b.c", None, "GPL-3.0", "lib/COPYING.txt"),
        (
            "lib/own.c",
            corpus.generate_text(0, 200_000)
            + " // SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            None,
        ),
        ("library/license.py", "# All rights reserved", PROPRIETARY, None),
        ("library/c.c", "", "MIT", "LICENSE"),
        (None, "nothing", None, None),
        (None, gpl, "GPL-3.0", None),
    ]
    df = spark.createDataFrame([file[:2] for file in files], "path string, text string")
    rows = collect_rows(
        scan_licenses(
            corpus.with_extra_columns(
                df, "License", "folder", "own", "notices", "unrecognised"
            )
        )
    )
    corpus.assert_extra_columns_preserved(rows)
    actual = [(row["path"], row["license"], row["inherited_from"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        ((path, *rest) for path, _, *rest in files), key=repr
    )
    unrecognised_by_path = {
        row["path"]: row["unrecognised_file"]
        for row in rows
        if row["unrecognised_file"]
    }
    assert unrecognised_by_path == dict.fromkeys(
        ["lib/deep/LICENSE", "lib/deep/er/b.c"], "lib/deep/LICENSE"
    )
    assert scan_licenses(df.limit(0)).collect() == []
