import random
import re
import textwrap

import pytest

from barloom.llm import jobs
from barloom.llm.license_passages import Template, with_passages
from barloom.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED
from barloom.llm.licenses import scan_licenses
from tests.llm import licenses_by_hand
from tests.llm.texts import (
    sort_rows,
    generate_text,
    plan_uses_python,
    with_conflicting_columns,
)

LICENSE_TEXTS = {
    name: " ".join(re.sub(r"[][]", "", text).split())
    for name, text in reversed(TEMPLATES)
}
# Synthetic files, copyright holders and notices. Each FILES row is (path, text, license, inherited_from).
GPL_HEADER = """#!/bin/sh
# Copyright (C) Nobody. All rights reserved.
#
# This library is free software; you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version.
exit 0
"""
NOTICE = "This tool is released under the MIT licence"
FILES = [
    (
        "a/LICENSE",
        f"Copyright Nobody\n\n{LICENSE_TEXTS['MIT']}\n\n{generate_text(1, 200)}",
        "MIT",
        None,
    ),
    ("a/main.py", "print(1)", "MIT", "a"),
    ("a/main.py", "print(1)", "MIT", "a"),
    ("./a//x/y/z/deep.c", None, "MIT", "a"),
    ("a/run.sh", GPL_HEADER, "GPL-2.0", None),
    ("a/license.py", "", "MIT", "a"),
    (
        "a/vendor/COPYING.txt",
        f"All rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        "BSD-3-Clause",
        None,
    ),
    ("a/vendor/LICENSE-other", "Ask us.", UNRECOGNISED, None),
    ("a/vendor/lib/x.c", "int x;", "BSD-3-Clause", "a/vendor"),
    ("a/closed/Licence.md", None, UNRECOGNISED, None),
    ("a/closed/y.c", "int y;", UNRECOGNISED, "a/closed"),
    ("ab/other.c", "A driving license is needed to drive.", None, None),
    ("b/two.c", f"/* {LICENSE_TEXTS['BSD-2-Clause']} */", "BSD-2-Clause", None),
    ("b/tag.rs", "// SPDX-License-Identifier: MPL-2.0\nfn main() {}", "MPL-2.0", None),
    (
        "b/long.txt",
        f"{generate_text(2, 60_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(3, 50)}",
        "CC-BY-NC-4.0",
        None,
    ),
    (
        "b/comments.sh",
        "# note\n" * 20_000 + "# Licensed under the Apache License, Version 2.0.",
        "Apache-2.0",
        None,
    ),
    ("b/closed.txt", "(c) Nobody. All rights reserved.", PROPRIETARY, None),
    (
        "b/tie.txt",
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC",
        "ISC AND MIT",
        None,
    ),
    ("notice", NOTICE, "MIT", None),
    (
        None,
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        None,
    ),
    (None, None, None, None),
]


def create_files_df(spark, files):
    return spark.createDataFrame([row[:2] for row in files], "path string, text string")


@pytest.fixture(scope="module")
def scanned(spark):
    result_df = scan_licenses(
        with_conflicting_columns(
            create_files_df(spark, FILES), "license", "directory", "notice"
        )
    )
    assert not plan_uses_python(result_df)
    return result_df.collect()


def test_files_declare_or_inherit_their_license(scanned):
    assert sort_rows(
        (row.path, row.license, row.inherited_from) for row in scanned
    ) == sort_rows((f[0], *f[2:]) for f in FILES)


# Synthetic notices mapped to their expected license.
NOTICES = {
    "// GPLv3\nint x;": "GPL-3.0",
    "SPDX-License-Identifier: MIT AND GPL-3.0": "GPL-3.0 AND MIT",
    "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": "BSD-3-Clause AND GPL-2.0",
    "SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
    "SPDX-License-Identifier: Garden-1.0": UNRECOGNISED,
    "SPDX-License-Identifier: MIT-CMU": UNRECOGNISED,
    "SPDX-License-Identifier: MIT-0": "MIT-0",
    "SPDX-License-Identifier: MIT AND Garden AND ISC": f"ISC AND MIT AND {UNRECOGNISED}",
    "SPDX-License-Identifier: Garden AND MIT": f"MIT AND {UNRECOGNISED}",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "Photo: Nobody (CC BY-NC-SA 4.0)": "CC-BY-NC-SA-4.0",
    "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    "Licensed under the Eclipse Public License, Version 2.0.": "EPL-2.0",
    "Licensed under the Garden Public License, Version 2.0.": UNRECOGNISED,
    "Licensed under the Apache License, Version 9.0.": UNRECOGNISED,
    "Released under the GNU Lesser General Public License v3.": "LGPL-3.0",
    "Dual licensed under MIT or the Apache License 2.0.": "Apache-2.0 AND MIT",
    "This project is not licensed under the MIT License.": UNRECOGNISED,
    "Licensed under the GPLv2, not under the MIT License.": "GPL-2.0",
    '{"name": "x",\n "license": "ISC"}': "ISC",
    "Name: x\nLicense: MIT\n\n" * 300: "MIT",
    "License: Garden\nName: y\nLicense: MIT": f"MIT AND {UNRECOGNISED}",
    "left 1.2 - MIT License\nright 3 (Apache-2.0)": "Apache-2.0 AND MIT",
    "We studied at MIT and learnt why the MIT License is shorter than the GPLv3 is.": None,
    "Kommst du mit? Mit, ja. They were released under supervision.": None,
}


def test_notice_reports_all_declared_licenses_or_blocks_inheritance(spark, tmp_path):
    files = [
        ("LICENSE", LICENSE_TEXTS["Zlib"]),
        *((f"src/{i}", text) for i, text in enumerate(NOTICES)),
    ]
    create_files_df(spark, files).write.parquet(str(tmp_path / "files.parquet"))
    license_by_path = {
        row.path: row.license
        for row in jobs.license_report(spark, str(tmp_path)).collect()
    }
    assert {text: license_by_path[path] for path, text in files[1:]} == {
        text: declared or "Zlib" for text, declared in NOTICES.items()
    }


def test_every_template_passes_prefilter_and_matches_its_license(spark):
    known_templates = [
        (name, re.sub(r"^\[([^]]*)]$", r"License: \1", text))
        for name, text in TEMPLATES
        if name != UNRECOGNISED
    ]
    files = [
        (str(i), re.sub(r"[][]", "", text), name)
        for i, (name, text) in enumerate(known_templates)
    ]
    assert sort_rows(scan_licenses(create_files_df(spark, files))) == sort_rows(
        (path, name, 1.0, None) for path, _, name in files
    )


def test_random_file_tree_matches_dense_vector_reference(spark):
    def add_noise(text):
        return " ".join(
            word if rng.random() < 0.93 else generate_text(rng.random(), 1)
            for word in text.split()
        )

    rng, files = random.Random(0), []
    license_texts = [text for text in LICENSE_TEXTS.values() if len(text) > 60] + [
        text[:200] for text in NOTICES
    ]
    for i in range(150):
        directories = rng.choices("abc", k=rng.randrange(1, 5))
        paragraphs = [
            generate_text(i, 20),
            *map(add_noise, rng.choices(license_texts, k=rng.choice([0, 0, 1, 1, 3]))),
        ]
        filename = rng.choice(["LICENSE-{}", "x{}.c", "x{}.py", "x{}.txt"]).format(i)
        files.append(
            (
                "/".join([*directories, filename]),
                "\n\n".join(rng.sample(paragraphs, len(paragraphs))),
            )
        )
    rows = sort_rows(scan_licenses(create_files_df(spark, files)))
    expected = sort_rows(licenses_by_hand.scan_files(files))
    assert rows == [pytest.approx(row) for row in expected]
    assert (
        sum(0 < (row[2] or 0) < 1 for row in rows) > 20
        and sum(row[3] is not None for row in rows) > 20
    )


@pytest.mark.parametrize("n_lines", [300, 6000])
def test_passages_scale_linearly_with_notice_list_size(spark, n_lines):
    names = (
        "MIT License",
        "Apache License, Version 2.0",
        "BSD 3-Clause License",
        "Mozilla Public License 2.0",
    )
    text = "\n".join(
        f"package{i} is licensed under the {names[i % 4]}." for i in range(n_lines)
    )
    passages = with_passages(
        create_files_df(spark, [("NOTICE", text)]),
        [Template.of(*template) for template in TEMPLATES],
    ).first()[1]
    assert n_lines < len(passages) < 5 * n_lines and sum(
        len(passage.words) for passage in passages
    ) < 3 * len(text)


def wrap(text, width=76, separator="\n\n"):
    return separator.join(
        textwrap.fill(sentence, width)
        for sentence in re.split(r"(?<=[.:]) (?=[A-Z])", text)
    )


def test_wrapped_headers_fully_match_in_any_layout(spark):
    # Synthetic files and copyright holders.
    copyright_line = "Copyright Nobody. All rights reserved."
    code = "\n".join(f"x{i} = f(y{i}, 3)" for i in range(150))
    layouts = {
        "docstring.py": lambda text: f'"""A tool.\n\n{copyright_line}\n\n{wrap(text)}\n"""\n{code}',
        "plain.txt": lambda text: f"{generate_text(4, 300)}\n\n{copyright_line}\n\n{wrap(text)}\n\n{generate_text(5, 300)}",
        "dense.txt": lambda text: "\n".join(
            [generate_text(6, 300), wrap(text, 40, "\n"), generate_text(7, 300)]
        ),
        "bare.c": lambda text: f"/*\n{copyright_line}\n{wrap(text)}\n*/\n{code}",
        "page.html": lambda text: f"<!--\n{wrap(text)}\n-->\n<p>Hello</p>".replace(
            "\n", "\r\n"
        ),
    }
    names = (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
    )
    files = [
        (f"{name}/{filename}", layout(LICENSE_TEXTS[name]), name)
        for name in names
        for filename, layout in layouts.items()
    ]
    rows = scan_licenses(create_files_df(spark, files)).collect()
    assert {row.path: row.license for row in rows} == {
        path: name for path, _, name in files
    }
    assert min(row.cosine for row in rows) == pytest.approx(1)


def test_detects_wrapped_key_phrase_and_file_with_license_name_suffix(spark):
    # Synthetic files.
    files = [
        (
            "p/LICENSE.BSD",
            f"All rights reserved.\n\n{wrap(LICENSE_TEXTS['BSD-2-Clause'])}",
            "BSD-2-Clause",
            None,
        ),
        ("p/x.py", "", "BSD-2-Clause", "p"),
        ("q/license.mit.py", "", None, None),
        (
            "q/free.sh",
            "# " + LICENSE_TEXTS["Unlicense"].replace("public ", "public\n# "),
            "Unlicense",
            None,
        ),
    ]
    assert sort_rows(
        scan_licenses(create_files_df(spark, files)).drop("cosine")
    ) == sort_rows((f[0], *f[2:]) for f in files)


def test_multi_paragraph_license_with_single_keyword_fully_matches(spark):
    clauses = [" ".join(f"word{clause}x{i}" for i in range(10)) for clause in range(30)]
    license_text = "\n\n".join(
        [*clauses[:20], "The garden license applies.", *clauses[20:]]
    )
    files_df = create_files_df(
        spark,
        [
            (
                "x",
                f"{generate_text(8, 500)}\n\n{license_text}\n\n{generate_text(9, 500)}",
            )
        ],
    )
    [row] = scan_licenses(files_df, [("Garden", license_text)]).collect()
    assert (row.license, row.cosine) == ("Garden", pytest.approx(1))


def test_custom_templates_and_root_license_inheritance(spark):
    files_df = create_files_df(
        spark,
        [("LICENSE", "The garden licence applies"), ("x/y", ""), ("z", ""), (None, "")],
    )
    result_df = scan_licenses(
        files_df, [("Garden", "the garden license applies")]
    ).drop("cosine")
    assert sort_rows(result_df) == sort_rows(
        [
            ("LICENSE", "Garden", None),
            ("x/y", "Garden", ""),
            ("z", "Garden", ""),
            (None,) * 3,
        ]
    )


def test_empty_input(spark):
    assert scan_licenses(create_files_df(spark, [])).count() == 0
