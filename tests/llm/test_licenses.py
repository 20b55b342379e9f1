"""Tests for license scanning. The sample files and their copyright holder are fictional."""

import random
import re
from collections import Counter
from itertools import pairwise
from math import hypot, log
from pathlib import Path

import pytest

from docketry.llm.license_index import TemplateIndex
from docketry.llm.license_templates import TEMPLATES
from docketry.llm.licenses import MIN_SIMILARITY, match_passages, scan_licenses
from docketry.sources.frames import create_small_df
from tests.helpers import column
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.license_samples import HEADERS, NON_LICENSE_TEXTS

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def get_license_text(spdx_id):
    return max(
        (text for template_id, text in TEMPLATES if template_id == spdx_id), key=len
    )


def format_as_comment(text):
    return "".join(f" * {line.strip()}\n" for line in text.splitlines())


def scanned(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return scan_licenses(
        with_conflicting_columns(
            create_small_df(spark, rows, "doc_id BIGINT, path STRING, text STRING")
        )
    )


def count_terms(text):
    words = re.findall(
        r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower().replace("licence", "license")
    )
    return Counter([*words, *map(" ".join, pairwise(words))])


def test_similarity_matches_reference_tfidf_cosine(spark):
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )
    num_licenses = len(dict(TEMPLATES))

    def vectorize(text):
        weights = {
            t: (1 + log(n)) * (1 + log((1 + num_licenses) / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text):
        vector = vectorize(text)
        cosine, name = max(
            (sum(vector[t] * w for t, w in vectorize(template).items()), name)
            for name, template in TEMPLATES
        )
        return name, pytest.approx(cosine)

    texts = [
        "the MIT licence, MIT",
        "GNU Lesser General Public License 2.1 or so",
        get_license_text("ISC")[:120],
    ]
    matches_df = match_passages(
        create_small_df(spark, enumerate(texts), "passage INT, text STRING"),
        min_similarity=0,
    )
    assert [row[1:3] for row in sorted(matches_df.collect())] == list(
        map(find_best_match, texts)
    )


def test_detects_every_template_in_mid_file_comment(spark):
    code = "int main() { return 0; }\n" * 40
    result_df = scanned(
        spark,
        [
            (name, f"{code}\n{format_as_comment(text)}\n{code}")
            for name, text in TEMPLATES
        ],
    )
    assert result_df.filter("own_license = path").count() == len(TEMPLATES)


def test_detects_declaration_inside_long_line(spark):
    filler = (
        "The pilot renewed a fishing licence at the harbour office. It rained for a week and nobody sailed. "
        * 20
    )
    licensed_text = f"{filler}Licensed under the Apache License, Version 2.0. {filler}"
    result_df = scanned(spark, [("a", licensed_text), ("b", filler)])
    assert {row.path: row.license for row in result_df.collect()} == {
        "a": "Apache-2.0",
        "b": None,
    }


def test_name_only_notice_overrides_directory_license(spark):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Distributed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is marked with CC0 1.0 Universal": "CC0-1.0",
    }
    files = [
        ("LICENSE", get_license_text("MIT")),
        *((notice, f"A walk by the sea\n{notice}") for notice in notices),
    ]
    assert {row.path: row.license for row in scanned(spark, files).collect()} == {
        "LICENSE": "MIT",
        **notices,
    }


def test_pruning_keeps_all_matches_that_meet_threshold():
    rng = random.Random(3)
    pruned_index = TemplateIndex(TEMPLATES, MIN_SIMILARITY)
    full_index = TemplateIndex(TEMPLATES, 0)
    for _, text in TEMPLATES * 5:
        # Perturb each template by dropping words and inserting out-of-vocabulary ones.
        words = [word for word in text.split() if rng.random() < 0.9]
        for _ in range(rng.randrange(6)):
            words.insert(
                rng.randint(0, len(words)), rng.choice(["zork", "blib", "quux"])
            )
        best = full_index.match(" ".join(words))
        assert pruned_index.match(" ".join(words)) == (
            best if best and best.similarity >= MIN_SIMILARITY else None
        )


def test_threshold_separates_common_headers_from_non_license_text(spark):
    samples = [*HEADERS, *((None, text) for text in NON_LICENSE_TEXTS)]
    template_term_counts = [count_terms(text) for _, text in TEMPLATES]
    assert not any(count_terms(text) in template_term_counts for _, text in samples)
    rows = scanned(
        spark, [(text, format_as_comment(text)) for _, text in samples]
    ).collect()
    assert {row.path: row.own_license for row in rows} == {
        text: name for name, text in samples
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no standard licence files"
)
def test_files_inherit_from_real_license_files(spark):
    spdx_ids = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    spdx_ids |= {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    files = [
        (f"{name}/LICENSE", (SYSTEM_LICENSES / name).read_text()) for name in spdx_ids
    ]
    rows = (
        scanned(spark, files + [(f"{name}/a.c", "code") for name in spdx_ids])
        .filter("inherited")
        .collect()
    )
    assert {row.path.removesuffix("/a.c"): row.license for row in rows} == spdx_ids


def test_title_disambiguates_near_identical_licenses(spark):
    # Synthetic samples: each license's title followed by the full text of a related license.
    gpl_body = get_license_text("GPL-3.0").partition("\n\n")[2]
    texts = {
        "AGPL-3.0": f"GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n{gpl_body}",
        "SSPL-1.0": f"Server Side Public License\nVERSION 1, OCTOBER 16, 2018\n\n{gpl_body}",
        "CC-BY-NC-4.0": get_license_text("CC-BY-SA-4.0").replace(
            "ShareAlike", "NonCommercial"
        ),
        "CC-BY-ND-3.0": get_license_text("CC-BY-3.0").replace(
            "Attribution 3.0", "Attribution-NoDerivs 3.0"
        ),
    }
    rows = scanned(
        spark, [(f"{name}/LICENSE", text) for name, text in texts.items()]
    ).collect()
    assert {row.path: row.license for row in rows} == {
        f"{name}/LICENSE": name for name in texts
    }


def test_distinguishes_bsd_variants_despite_shared_disclaimer(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    rows = scanned(spark, [(name, get_license_text(name)) for name in names]).collect()
    assert {row.path: row.license for row in rows} == {name: name for name in names}


def test_distinguishes_licenses_with_similar_names(spark):
    declarations = {
        "CC-BY-NC-ND-4.0": "Photo licensed under CC BY-NC-ND 4.0",
        "CC-BY-SA-3.0": "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "EPL-2.0": "// Licensed under the Eclipse Public License, Version 2.0",
        "GFDL-1.3": "This manual is released under the GNU Free Documentation License, Version 1.3",
        "SSPL-1.0": "# SPDX-License-Identifier: SSPL-1.0",
    }
    rows = scanned(spark, declarations.items()).collect()
    assert {row.path: row.license for row in rows} == {
        name: name for name in declarations
    }


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_resolves_license_from_file_or_nearest_directory(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    notice = f"Copyright (c) 2001 Example Ltd.\nAll rights reserved.\n\n{get_license_text('BSD-3-Clause')}"
    cases = {
        "LICENSE": (
            f"Copyright 2020 Example Ltd.\n\n{get_license_text('MIT')}",
            "MIT",
            "LICENSE",
        ),
        "a.c": ("code", "MIT", "LICENSE"),
        "x/y/z/deep.c": (
            "She lost her driving license and the permission to park.",
            "MIT",
            "LICENSE",
        ),
        "x/own.c": (format_as_comment(notice), "BSD-3-Clause", "x/own.c"),
        "lib/COPYING.txt": (get_license_text("GPL-2.0"), "GPL-2.0", "lib/COPYING.txt"),
        "./lib//inner/b.c": ("code", "GPL-2.0", "lib/COPYING.txt"),
        "library/license.py": ("code", "MIT", "LICENSE"),
        "dual/LICENSE-APACHE": (
            get_license_text("Apache-2.0"),
            "Apache-2.0",
            "dual/LICENSE-APACHE",
        ),
        "dual/LICENSE-ISC": (get_license_text("ISC"), "ISC", "dual/LICENSE-ISC"),
        "dual/c.c": ("code", "Apache-2.0 AND ISC", "dual/LICENSE-APACHE"),
        "vendor/Licence.md": ("Ask us first.", "NOASSERTION", "vendor/Licence.md"),
        "vendor/d.c": ("code", "NOASSERTION", "vendor/Licence.md"),
    }
    rows = scanned(spark, [(path, case[0]) for path, case in cases.items()]).collect()
    assert {row.path: (row.license, row.license_path) for row in rows} == {
        p: case[1:] for p, case in cases.items()
    }


def test_handles_edge_case_rows(spark):
    declaration = "Released under the MIT License."
    files = [("a/odd", text) for text in EDGE_CASE_TEXTS] + [
        (None, "code"),
        ("", "code"),
        ("b/LICENSE", None),
    ]
    files += [
        (None, declaration),
        *[("twice", declaration)] * 2,
        ("long", "word " * 200_000 + f"\n{declaration}"),
    ]
    assert Counter(column(scanned(spark, files), "license")) == {
        "MIT": 4,
        "NOASSERTION": 1,
        None: len(EDGE_CASE_TEXTS) + 2,
    }


def test_handles_empty_input(spark):
    assert scanned(spark, []).collect() == []
