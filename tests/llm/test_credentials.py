"""All credentials, names and hosts in this file are made up for the tests."""

import random
import re

from curbwatch.llm.credentials import (
    BASE_KINDS,
    RULES,
    redact_credentials,
    scan_credentials,
)
from tests.comparison import get_physical_plan
from tests.llm.brute_force import find_base_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents_table,
    generate_text,
)

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
OPAQUE_TOKEN = "Zx9madeUpQ7" * 3
HEX_TOKEN = "0123456789abcdef" * 2


def expected_spans(text: str, max_gap: int) -> list[tuple]:
    rules_by_kind = {rule.kind: rule for rule in RULES}
    weak_spans = [
        (rule.kind, *m.span())
        for rule in RULES
        if rule.is_weak
        for m in re.finditer(rule.pattern, text, re.A)
    ]
    candidates = sorted(
        find_base_spans(text) + weak_spans,
        key=lambda span: (span[1], list(rules_by_kind).index(span[0])),
    )

    def is_credential_pair(a: tuple, b: tuple) -> bool:
        is_near = b[1] <= a[2] + max_gap and a[1] <= b[2] + max_gap
        roles = rules_by_kind[a[0]].role, rules_by_kind[b[0]].role
        text_between = text[min(a[1], b[1]) : max(a[1], b[1])]
        return (
            is_near
            and roles.count("secret") == 1
            and not re.search(r"\n[ \t\r]*\n", text_between)
        )

    annotated_spans = [
        (*a, any(is_credential_pair(a, b) for b in candidates)) for a in candidates
    ]
    return [span for span in annotated_spans if span[3] or span[0] in BASE_KINDS]


def test_spans_match_brute_force(spark):
    fragments = [
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:-1],
        OPAQUE_TOKEN,
        HEX_TOKEN,
        HEX_TOKEN[:23],
        "Token",
        "API_KEY",
        "paſſword",
        '"',
        " = ",
        "=",
        ":",
    ]
    fragments += [
        "user=sam",
        "pwd: tulip",
        "host=db.example",
        "ftp://sam:tulip@files.example",
        "abcdef",
        "abc",
        "🚕é",
    ]
    fragments += [" "] * 8 + ["\n", "\n \n", " and some words between "]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, rows[1][1]),
        (2, rows[3][1]),
        (151, "token=token: abcdefg"),
    ]
    expected = [(doc_id, expected_spans(text or "", 30)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert to_multiset(
        scan_credentials(documents_table(spark, rows), reach=30)
    ) == to_multiset(expected)


def test_redacts_credentials_and_ignores_unpaired_weak_matches(spark):
    long_text = generate_text(1, 30_000)
    redaction_cases = {
        "login: sam, pwd=tulip ok": "#, # ok",
        f"🚕 {ACCESS_KEY_ID} / {OPAQUE_TOKEN}": "🚕 # / #",
        f'token = "{HEX_TOKEN}" ends': '#" ends',
        f"{long_text} secret={HEX_TOKEN} {long_text} "
        * 3: f"{long_text} # {long_text} "
        * 3,
        f"{HEX_TOKEN} " * 20_000: "# " * 20_000,
    }
    unchanged_texts = [
        "pwd=tulip",
        "user=sam host=db.example",
        "user=sam\n\npwd=tulip",
        f"user=sam {'x ' * 101}{OPAQUE_TOKEN}",
    ]
    cases = redaction_cases | {text: text for text in [*unchanged_texts, None, ""]}
    docs = documents_table(
        spark, [(n, text, -1) for n, text in enumerate(cases)] * 2, ", n_chars long"
    )
    redacted = redact_credentials(docs, placeholder="#", length_column="n_chars")
    expected = [
        (n, new, -1 if new == old else len(new))
        for n, (old, new) in enumerate(cases.items())
    ]
    assert redacted.dtypes == docs.dtypes
    assert to_multiset(redacted) == to_multiset(
        documents_table(spark, expected * 2, ", n_chars long")
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    for result in scan_credentials(documents_table(spark, [])), redact_credentials(
        documents_table(spark, [])
    ):
        assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result))
        assert result.collect() == []
