"""The detector on planted traffic, which is made up for the test, and against staff verdicts."""

from __future__ import annotations

from random import Random

import pytest

from keyrepair.learning.abnormal_names import build_call_log, detect_abnormal_names
from keyrepair.queries import estimates
from keyrepair.sources import schemas
from tests.odd_site import SECONDS_PER_DAY, write_site
from tests.support import (
    at,
    make_df,
    make_writes_df,
    make_mapping,
    collect_sorted,
    write,
)


@pytest.mark.parametrize("bots", [3, 12, 60])
def test_flags_bots_regardless_of_their_share_of_names(spark, tmp_path, bots):
    writes = [
        write(n, "insert", n, f"name{n}", f"u{n}", second=100 * n)
        for n in range(bots, 600)
    ]
    writes += [
        write(
            1000 + n,
            "update",
            n,
            f"Name{n % bots}",
            None,
            second=Random(n).random() * 60,
        )
        for n in range(100 * bots)
    ]
    flagged_df = estimates.detect_abnormal_names(
        spark, write_site(tmp_path, {"uuid_writes": writes})
    )
    expected = {f"name{n}": "bot" for n in range(bots)}
    assert dict(collect_sorted(flagged_df, "name_key", "pattern")) == expected


def test_distinguishes_abuse_from_benign_high_volume_traffic():
    rng = Random(0)
    rows = [
        (1, "victim", "own"),
        (2, "watched", "W"),
        (3, "mover", "old"),
        (4, "retrier", "r"),
    ]
    rows += [(10 + n, "Guest", f"g{n}") for n in range(10)]
    claims = [("Victim", f"rival{n % 2}", 9000 * n) for n in range(6)]
    claims += [("mover", f"new{n}", 3 * SECONDS_PER_DAY * n) for n in range(4)]
    claims += [("retrier", "other", second) for second in (0, 1, 3, 7, 15, 31)]
    claims += [("newcomer", f"n{n}", 1000 * n**2) for n in range(8)]
    claims += [
        ("guest", f"fresh{n}", rng.random() * 2 * SECONDS_PER_DAY) for n in range(9000)
    ]
    lookups = [("uuid", "w", 900 * n + rng.randrange(9)) for n in range(20)]
    lookups += [
        ("name", "star", rng.random() * 2 * SECONDS_PER_DAY) for _ in range(9000)
    ]

    writes = [write(n, "insert", n, *claim) for n, claim in enumerate(claims)]
    responses = [
        (n, *key, 200, "[]", at(second)) for n, (*key, second) in enumerate(lookups)
    ]
    calls_df = build_call_log(
        make_writes_df(*writes, *writes[6:7] * 50),
        make_df(responses, schemas.RESPONSES),
    )
    flagged_df = detect_abnormal_names(make_mapping(*rows), calls_df)
    assert collect_sorted(flagged_df, "name_key", "pattern", "reasons") == [
        ("victim", "takeover", "rival_claims"),
        ("watched", "bot", "steady"),
    ]


@pytest.mark.parametrize("site", ["odd_site", "empty_site"])
def test_flagged_names_are_unique_for_edge_case_and_empty_logs(
    spark, request, site, like_a_cluster
):
    flagged_df = estimates.detect_abnormal_names(spark, request.getfixturevalue(site))
    names = collect_sorted(flagged_df, "name_key")
    assert len(set(names)) == len(names) and (None,) not in names


def test_flags_agree_with_staff_labels(spark, large_sample_site):
    metrics = collect_sorted(
        estimates.measure_abuse_detection(spark, large_sample_site)
    )
    rates = {
        label: (flagged / total, matched / total)
        for label, total, flagged, matched in metrics
    }
    assert rates["bot"][1] >= 0.85 and rates["takeover"][1] >= 0.85
    assert rates["harmless"][0] <= 0.05
