"""Tests for secret pattern matching, assignment parsing and redaction. All credentials are fake."""

import re
import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, secret_scan
from starmart.llm.secret_scan import find_secrets
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    preserves_conflicting_columns,
    sha256,
)
from tests.support import to_multiset

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        (s.name, text[s.start : s.end])
        for s in find_secrets(text)
        if s.kind == "literal"
    ]


@pytest.mark.parametrize(
    "text",
    [
        '🙂 é TOKEN = "0123456789abcdef0"',
        "token=short1 token=secret=abcdefgh apikey':'abcdefghijk api_key: abcdefghijkl",
        "to\u212aen=abcdefghijklmnop \u017fecret=abcdefghijklmnop password\t=abcdefghijklmnop",
        f"AKIA{'Z' * 13} xAKIA{'Z' * 14} AKIAAKIA{'9' * 16} {'a' * 15} g{'a' * 16}",
    ],
)
def test_fixed_patterns_match_reference_on_boundary_cases(text):
    assert [
        s[:3] for s in find_secrets(text) if s.kind != "literal"
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, name",
    [
        ("db_pwd = 'Zq7!mK2#vX9p'", "db_pwd"),
        ('const clientSecret: string = "Zq7!mK2#vX9p";', "clientSecret"),
        ('{"user": "ann", "passphrase": "Zq7!mK2#vX9p"}', "passphrase"),
        ("mail:\n  smtp-password: Zq7!mK2#vX9p\n", "smtp-password"),
        ("export SIGNING_KEY=Zq7!mK2#vX9p", "SIGNING_KEY"),
        ("config['auth_token'] = `Zq7!mK2#vX9p`", "auth_token"),
        ("['password' => 'Zq7!mK2#vX9p']", "password"),
        ('apiKey := "Zq7!mK2#vX9p"', "apiKey"),
        ('#define WIFI_PASS "Zq7!mK2#vX9p"', "WIFI_PASS"),
        ("tool --verbose --password Zq7!mK2#vX9p", "password"),
        ("<password>Zq7!mK2#vX9p</password>", "password"),
        ('<add key="DbPassword" value="Zq7!mK2#vX9p"/>', "DbPassword"),
        ('link = "Server=db;Pwd=Zq7!mK2#vX9p;Pooling=true"', "Pwd"),
        ("env:\n  - name: DB_PASSWORD\n    value: Zq7!mK2#vX9p\n", "DB_PASSWORD"),
        ('{"name": "API_KEY", "value": "Zq7!mK2#vX9p"}', "API_KEY"),
        ("define( 'DB_PASSWORD', 'Zq7!mK2#vX9p' );", "DB_PASSWORD"),
        ('x = os.getenv("SECRET_KEY", "Zq7!mK2#vX9p")', "SECRET_KEY"),
        ('source.setPassword("Zq7!mK2#vX9p");', "Password"),
        ('p = "Zq7!mK2#vX9p"; client.set_api_key(p)', "api_key"),
        ('curl -H "Authorization: Bearer Zq7!mK2#vX9p"', "Authorization"),
        ("LINK=postgres://ann:Zq7!mK2#vX9p@db:5432/main", "url.password"),
        ('p = "Zq7!mK2#vX9p"\nlink = f"redis://:{p}@cache"', "url.password"),
    ],
)
def test_extracts_name_and_literal_from_each_syntax(text, name):
    assert literals(text) == [(name, "Zq7!mK2#vX9p")]


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    code = 'a = "Zq7!mK"\nb = a + "2#v"\nunused = "Hh8$nB3@wY0q"\npassword = f"{b}X9p"'
    assert literals(code) == [("password", part) for part in ("Zq7!mK", "2#v", "X9p")]
    assert literals("token: ${LATER}\nLATER=Zq7mK2vX9pLw") == [
        ("token", "Zq7mK2vX9pLw")
    ]
    append_code = 's = "Zq7!mK"\ns += "2#vX9p"\npwd = s'
    assert literals(append_code) == [("pwd", "Zq7!mK"), ("pwd", "2#vX9p")]


def test_detects_multiline_triple_quoted_literal():
    key = "\nZq7mK2vX9p\nHh8nB3wY0q\n"
    assert literals(f"private_key = '''{key}'''") == [("private_key", key)]


def test_yaml_block_scalar_ends_at_dedent():
    key = "Zq7mK2vX9p\n    Hh8nB3wY0q"
    assert literals(f"tls:\n  private_key: |-\n    {key}\n  port: 8443") == [
        ("private_key", key)
    ]
    assert literals("script: |\n  cd /srv\n  PASS=Zq7mK2vX9pLw\n") == [
        ("PASS", "Zq7mK2vX9pLw")
    ]


def test_variable_resolves_to_latest_preceding_assignment():
    code = 'x = "Hh8$nB3@wY0q"\nx = "Zq7!mK2#vX9p"\nsecret = x\nx = "Ll5%cD1^tU4r"'
    assert literals(code) == [("secret", "Zq7!mK2#vX9p")]


@pytest.mark.parametrize(
    "text",
    [
        'password = os.environ["DB_PASSWORD_2"]',
        'password = "${FROM_VAULT_42}"',
        'api_key = "your_api_key_here"',
        'password_file = "/etc/app/pw-2.txt"',
        'if password == "Zq7!mK2#vX9p":',
        'tokenizer = "byte-level-50k"',
        "The secret: perseverance.",
        "token = other\nother = token",
        "user.setPassword(hashed_value_2)",
        'fields = ("password", "confirmation")',
        "https://host:8080/ann@home and postgres://ann:${FROM_VAULT_42}@db",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "s = s + s\n",
        'a="b=" + ',
        "a",
        '"',
        "x: '",
        "--a ",
        "pwd=1",
        "a='''",
        " a: |\n",
    ],
)
def test_detects_secret_after_long_repetitive_text(unit):
    text = unit * 20_000 + "\n;\npassword = 'Zq7!mK2#vX9p'"
    assert literals(text)[-1] == ("password", "Zq7!mK2#vX9p")


@pytest.mark.parametrize(
    "frame, unit", [("{}", ".--a"), ("password = '''{}\n.'''", "example ")]
)
def test_near_matches_do_not_cause_quadratic_runtime(frame, unit):
    start_time = time.process_time()
    assert literals(frame.format(unit * 100_000)) == []
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlaps_and_updates_length_column(spark):
    rows = [(1, f'é token="{"ab12" * 5}" and {"f" * 16}'), (2, "clean"), (3, None)]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    result_df = secret_scan.redact_secrets(docs_df, marker="#", length_column="n_chars")
    expected = [(1, 'é token="#" and #', 17), (2, "clean", -1), (3, None, -1)]
    assert to_multiset(result_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    assert result_df.dtypes == docs_df.dtypes


def test_handles_edge_case_rows(awkward):
    scanned_df = secret_scan.scan_secrets(awkward)
    assert to_multiset(
        (row.doc_id, *(s[:3] for s in row.secrets)) for row in scanned_df.collect()
    ) == to_multiset(
        (doc_id, *reference_spans(text or "")) for doc_id, text in make_edge_case_rows()
    )
    assert preserves_conflicting_columns(scanned_df, "secrets")
    assert preserves_conflicting_columns(secret_scan.redact_secrets(awkward))


def test_corpus_report_matches_reference(spark, corpus_dir, corpus):
    report = {
        row.doc_id: row for row in queries.secret_report(spark, corpus_dir).collect()
    }
    assert len(report) == len(corpus)
    for doc_id, text in corpus:
        spans = reference_spans(text, whole=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert report[doc_id][1:5] == (*counts, sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(report[doc_id].spans.split(","))
    assert any("literal" in row.spans for row in report.values())


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    rows = [
        (1, f'🙂 Token = "{"a" * 16}"'),
        (2, f"{'0' * 16}apikey={'x' * 12}"),
        (3, None),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_report(spark, str(tmp_path))
    expected = {1: "assign:2:27,hex:11:27", 2: "hex:0:17,assign:16:35", 3: ""}
    assert to_multiset(
        report_df.select("doc_id", "base_sha256", "spans")
    ) == to_multiset(
        (doc_id, sha256(spans), spans) for doc_id, spans in expected.items()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert secret_scan.scan_secrets(no_documents).collect() == []
    assert secret_scan.redact_secrets(no_documents).collect() == []
