"""The scanner matches known patterns exactly and distinguishes random tokens from identifiers."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries, secret_scan
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "TEST" * 4
RANDOM = "q7Zp0xV3kLw9Rj2mXc8TfB5y"

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = {
    "assign": (
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABC1234",
    "deadbeef",
    "🌫",
]


@pytest.fixture(scope="module")
def scanner(spark):
    generator = TextGenerator(seed=10)
    docs = documents(
        spark, [(None, None), *((n, generator.prose(100)) for n in range(300))]
    )
    return secret_scan.fit(secret_scan.generate_labelled_samples(docs))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_known_patterns_return_leftmost_matches_meeting_min_length(scanner, text):
    expected = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    [spans] = scanner.find([text])
    pattern_spans = [span for span in spans if span.kind != secret_scan.RANDOM_KIND]
    assert pattern_spans == sorted(expected, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "passwd' = '", HEX]), max_size=30).map(
        "".join
    )
)
def test_with_names_returns_full_match_span(scanner, text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    [spans] = scanner.find([text], with_names=True)
    pattern_spans = [span for span in spans if span.kind != secret_scan.RANDOM_KIND]
    assert pattern_spans == sorted(expected, key=lambda span: span[1])


def test_held_out_random_strings_are_flagged_and_identifiers_are_not(scanner):
    rng = random.Random(11)
    generator = TextGenerator(seed=11)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randint(20, 50)))
        for n in range(1000)
    ]
    identifiers = ["_".join(generator.words(6)) for _ in range(500)]
    identifiers += [
        "getUserAccountSettingsById",
        "MAX_CONNECTION_POOL_SIZE",
        "internationalization",
    ]
    identifiers += [
        "org/example/project/blob/main/README",
        "how-to-bake-sourdough-bread-2023",
    ]
    assert sum(map(bool, scanner.find(keys))) >= 980
    assert not any(scanner.find(identifiers))


@pytest.mark.parametrize(
    ("before", "lengths", "after"),
    [
        ("", range(12, 20), ""),
        ("sk_live_", [20], ""),
        ("com/services/notification/callback/", [32], "/message"),
        ("servicesnotificationcallback", [32], "messagehandler"),
    ],
    ids=["short", "prefixed", "in a path", "between letters"],
)
def test_spans_cover_short_and_embedded_keys(scanner, before, lengths, after):
    rng = random.Random(12)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(500)]
    spans_per_text = scanner.find([before + key + after for key in keys])
    covered = [
        any(
            start <= len(before) and end >= len(before + key) for _, start, end in spans
        )
        for key, spans in zip(keys, spans_per_text)
    ]
    assert sum(covered) >= 490


def test_detects_each_key_in_path_without_flagging_other_segments(scanner):
    path = "services/notification/callback/settings"
    text = f"🌫 {path}/{RANDOM}/{path}/{RANDOM[:14]}/{path}/{RANDOM}== {'-' * 15} __table_name__"
    [spans] = scanner.find([text])
    assert [text[start:end] for _, start, end in spans] == [
        RANDOM,
        RANDOM[:14],
        f"{RANDOM}==",
    ]


def test_masks_overlapping_secrets_once_and_preserves_other_text(spark, scanner):
    long_text = TextGenerator().prose(300_000)
    texts = [None, "", f"🌫 token: {HEX}.x {ACCESS}, {RANDOM}", f"{long_text} {HEX}"]
    redacted = documents(spark, list(enumerate(texts))).select(
        "doc_id", scanner.redacted(mask="#")
    )
    assert [text for _, text in collect_sorted_rows(redacted)] == [
        None,
        "",
        "🌫 token: # #, #",
        f"{long_text} #",
    ]


def test_detects_only_known_patterns_without_valid_training_samples(spark):
    samples = make_df(
        spark, "text string, is_secret boolean", [(None, True), (RANDOM, None)]
    )
    assert secret_scan.fit(samples).find([f"{HEX} {RANDOM}"]) == [[("hex", 0, 16)]]


def test_report_counts_and_lists_spans_with_code_point_offsets(spark, tmp_path):
    text = f'🌫 SECRET = "{HEX}" {RANDOM}'
    docs = documents(spark, [(1, text), (1, text), (2, None)])
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    pattern_spans = "assign:2:28,hex:12:28"
    flagged_row = (
        1,
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},random:30:54",
    )
    clean_row = (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    assert collect_sorted_rows(queries.secret_spans(spark, f"{tmp_path}/a")) == [
        flagged_row,
        flagged_row,
        clean_row,
    ]

    documents(spark, []).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert queries.secret_spans(spark, f"{tmp_path}/b").isEmpty()
