"""Test license scanning against an exhaustive search, using synthetically mutated license texts."""

import random
import re
from collections import Counter

import pytest

from rinkcast.errors import InputError
from rinkcast.llm import queries
from rinkcast.llm.license_templates import TEMPLATES, Template
from rinkcast.llm.licenses import LicenseScanner, ScanSettings, scan_licenses
from tests.llm import made_up
from tests.support import index_by_key, get_physical_plan


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner()


def test_every_tier_has_enough_bands_for_target_recall(scanner):
    settings = ScanSettings()
    for tier in (tier for tiers in scanner.index.tiers.values() for tier in tiers):
        miss_probability = (1 - tier.similarity**settings.rows_per_band) ** tier.n_bands
        assert 1 - miss_probability >= settings.recall


def test_every_template_matches_only_its_own_license_at_any_offset(scanner):
    for n, template in enumerate(TEMPLATES):
        prefix = made_up.prose(n, [0, 1, 77, 4090][n % 4]) + "\n"
        license_text = template.text.upper().replace("\n", "\n * ").strip(" *\n./")
        matches = scanner.scan(
            prefix + license_text + " " + made_up.prose(-n, n % 3 * 40)
        )
        span = (len(prefix), len(prefix) + len(license_text))
        assert matches == [(template.license, template.category, 1.0, *span)]


def best_containment(
    words: list[str], template_words: list[str], window_size: int
) -> float:
    template_shingles = set(zip(*(template_words[offset:] for offset in range(5))))
    shingles = list(zip(*(words[offset:] for offset in range(5))))
    overlaps = (
        template_shingles.intersection(shingles[i : i + window_size])
        for i in range(len(shingles))
    )
    return max(map(len, overlaps)) / len(template_shingles)


def test_mutated_templates_match_iff_containment_meets_threshold():
    rng, outcomes = random.Random(12), Counter()
    templates = [
        re.findall(r"\w+", made_up.prose(n, n, "south"))
        for n in (9, 20, 36, 67, 130, 600)
    ]
    scanner = LicenseScanner(
        [Template(str(len(w)), "permissive", " ".join(w)) for w in templates]
    )
    for n in range(400):
        template = rng.choice(templates)
        mutated = template[rng.randint(0, len(template) // 6) :]
        for i in rng.sample(
            range(len(mutated)), rng.randint(0, 1 + len(mutated) // 25)
        ):
            mutated[i] = "changed"
        text = " ".join(
            [made_up.prose(n, rng.randint(0, 300)), *mutated, made_up.prose(-n, 50)]
        )
        containment = best_containment(
            re.findall(r"\w+", text), template, len(template) - 4
        )
        expected = (
            [(str(len(template)), "permissive", containment)]
            if containment >= 0.8
            else []
        )
        assert [match[:3] for match in scanner.scan(text)] == expected
        outcomes[bool(expected)] += 1
    assert min(outcomes[True], outcomes[False]) > 100


def test_real_templates_with_repeats_and_insertions_match_exhaustive_scan(scanner):
    exhaustive = LicenseScanner()
    rng = random.Random(13)
    n_matches = 0
    exhaustive.index.candidates = lambda words: {
        (n, 0, len(words)) for n in range(len(TEMPLATES))
    }
    weights = [len(template.text) for template in TEMPLATES]
    for n in range(150):
        words = []
        for template in rng.choices(TEMPLATES, weights, k=3) * rng.randint(1, 2):
            template_words = template.text.split()
            i = rng.randrange(len(template_words))
            template_words[i:i] = made_up.prose(
                n, rng.randint(0, len(template_words) // 4)
            ).split()
            words += [
                *made_up.prose(-n, rng.choice([0, 3, 70])).split(),
                *template_words,
            ]
        matches = scanner.scan(" ".join(words))
        assert matches == exhaustive.scan(" ".join(words))
        n_matches += sum(match.containment < 1 for match in matches)
    assert n_matches > 200


def get_license_text(name: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            f"{get_license_text('BSD-3-Clause')} {made_up.prose(1, 300)} {get_license_text('BSD-2-Clause')}",
            ["BSD-3-Clause", "BSD-2-Clause"],
        ),
        (
            f"Copyright Ann. All rights reserved. {get_license_text('BSD-2-Clause')}",
            ["BSD-2-Clause"],
        ),
        (
            f"MIT License {made_up.prose(2)} All rights reserved",
            ["MIT", TEMPLATES[0].license],
        ),
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Some-note) OR Other OR ISC",
            ["GPL-2.0", "ISC"],
        ),
        ("GNU General Public License v3.0, or LGPLv2.1", ["GPL-3.0", "LGPL-2.1"]),
        ("Harvard AND MIT", []),
    ],
    ids=[
        "related",
        "copyright line",
        "far apart",
        "both",
        "choice",
        "titles",
        "no licence",
    ],
)
def test_identifies_licenses_in_common_notices(scanner, text, names):
    assert [match.license for match in scanner.scan(text)] == names


def test_scattered_fragments_do_not_match(scanner):
    license_texts = [
        template.text for template in TEMPLATES if template.license == "MIT"
    ]
    words = max(license_texts, key=len).split()
    fragments = [
        " ".join(words[start : start + 20]) for start in range(0, len(words), 15)
    ]
    assert scanner.scan(f" {made_up.prose(1, 200)} ".join(fragments)) == []


def test_query_returns_all_licenses_and_strictest_category(spark, tmp_path):
    two_licenses = "Released under the MIT License.\nPictures: CC BY-NC 4.0"
    texts = [
        two_licenses,
        made_up.prose(1, 30_000) + " All rights reserved.",
        made_up.prose(2),
        "",
        None,
    ]
    data_dir = made_up.write_tables(tmp_path, documents=made_up.numbered(texts))
    actual = index_by_key(queries.stated_licenses(spark, data_dir), "doc_id")
    assert [tuple(actual[n].values())[1:4] for n in range(5)] == [
        (True, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (True, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
        *[(False, [], None)] * 3,
    ]


def test_scan_preserves_edge_case_rows_without_shuffle(spark):
    docs = (
        made_up.make_edge_case_documents()
        + [{"text": "under the ISC license " * 3000}] * 2
    )
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, docs), "licenses", "license_matches"
    )
    scanned_df = scan_licenses(input_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert [row.licenses for row in scanned_df.collect()] == [[]] * (len(docs) - 2) + [
        ["ISC"]
    ] * 2
    assert scan_licenses(input_df.limit(0)).collect() == []


def test_accepts_empty_template_list_and_rejects_template_without_words():
    assert LicenseScanner([]).scan("All rights reserved") == []
    with pytest.raises(InputError):
        LicenseScanner([Template("Blank", "permissive", "...")])
