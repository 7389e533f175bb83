"""Personal data and secrets against plain regular expressions. All addresses, numbers and credentials here are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from crease.llm import secrets
from crease.llm.personal_data import document_personal_data
from crease.sources.tables import read_table


def passes_luhn(found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)][::-1]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * d % 10 + 2 * d // 10 for d in digits[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: passes_luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.findall("[0-9]", m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
TEXTS = [
    None, "", "é a.b@c.example.org, 10.0.0.255 10.0.0.256 +44 (20) 7946-0958", "4111 1111 1111 1111 4111-1111-1111-1112 1.2.3.4.5",
    " ".join(f"user{i}@example.org é {i}.1.2.3 token={i:09}" for i in range(700)), "PassWord = 'abcdefgh' secret: short api_key=ABCDEFGH.1 AKIA" + "Z9" * 8,
    hashlib.md5(b"made up").hexdigest() + " " + "0f" * 40 + " deadbeef", "token:token:token=password=secretsecret", "+1" + "5" * 40, "9" * 30_000, "a@" * 2000,
]


def find_plainly(text, rules):
    spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, passes)) in enumerate(rules.items())
                   for m in re.finditer(pattern, text or "") if passes(m))
    return [span for *_, span in spans]


@pytest.mark.parametrize("rules,job", [(PERSONAL, document_personal_data), (SECRET, secrets.document_secrets)], ids=["personal data", "secrets"])
def test_spans_equal_plain_expressions(spark, small_dir, tmp_path, rules, job):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    made_up = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    docs.unionByName(made_up).write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(map(tuple, docs.unionByName(made_up).collect()))
    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = find_plainly(texts[row.doc_id], rules)
        assert [span for span in row.spans.split(",") if span.split(":")[0] in rules] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert all(row[f"n_{kind}"] == sum(span.startswith(f"{kind}:") for span in want) for kind in rules)


def test_a_ledger_lasts_until_a_rule_changes(spark, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")

    def scan(texts):
        """How many texts a scan adds to the ledger, and the kinds it finds."""
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        before = spark.read.parquet(ledger).count() if (tmp_path / "ledger").exists() else 0
        found = {row.doc_id: [s.kind for s in row.spans] for row in secrets.scan_secrets(docs, ledger).collect()}
        return spark.read.parquet(ledger).count() - before, [found[i] for i in range(len(texts))]

    first, second = "token=abcdefgh1", "nothing here"
    assert scan([first, second, first]) == (2, [["assign"], [], ["assign"]])
    assert scan([first, "passwd: 12345678"]) == (1, [["assign"], ["assign"]])
    assert scan([second, first]) == (0, [[], ["assign"]])
    changed = [rule._replace(version=rule.version + 1, confirm=lambda found: ~found.contains("abc")) for rule in secrets.RULES]
    monkeypatch.setattr(secrets, "RULES", changed)
    assert scan([first, second]) == (2, [[], []])
