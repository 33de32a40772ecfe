"""Secret spans against Python's regular expressions, and the Markov models on held-out strings.

All credentials here are made up for the tests.
"""

import base64
import hashlib
import os
import re

import pytest

from spanforge.llm import secrets

PATTERNS = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    (re.compile("[0-9a-f]+"), 0, 32),
)


def known_spans(text):
    found = [
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


@pytest.fixture(scope="module")
def models(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return secrets.fit_models(secrets.labelled_strings(docs))


def test_known_forms_equal_python(spark, models):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = [r.text for r in docs.select("text").collect()]
    texts += [None, "", "é😀 Password = 'abcdefgh' api_key:short TOKEN=token=12345678 password=token: abcdefgh12"]
    texts += ["AKIA" + "AKIA" * 3 + " AKIAAAAA", "a" * 31 + " " + "0f" * 16, "secret=" + "0f" * 100_000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, known int")
    known = secrets._listed(secrets.F.filter("found", lambda s: s["kind"] < 3)).alias("spans")
    got = {r.doc_id: r.spans for r in secrets.find_secrets(rows, *models).select("doc_id", known).collect()}
    assert got == {i: known_spans(t) for i, t in enumerate(texts)}


def test_models_tell_random_strings_from_words(spark, models):
    random = [base64.b64encode(hashlib.sha256(bytes([i])).digest()).decode()[:30] for i in range(100)]
    words = ["the_configuration_of_another_thing", "interestinginformation", "und-die-einheit-der-verwaltung"]
    rows = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(random + words)], "doc_id long, text string")
    hits = {r.doc_id for r in secrets.find_secrets(rows, *models).where("size(found) > 0").collect()}
    assert len(hits & set(range(100))) >= 97 and not hits - set(range(100))


def test_ordinary_identifiers_rarely_raise_an_alarm(spark, models):
    ordinary = [
        "src/main/java/org/example/App", "-" * 40, "123e4567-e89b-12d3-a456-426614174000", "MAX_CONNECTION_RETRY_COUNT",
        "getUserAccountSettingsById", "usr/local/share/applications", "com/example/service/OrderServiceImpl",
        "application-configuration-2024", "AbstractSingletonProxyFactoryBean", "node_modules/react-dom/index",
        "test_user_can_reset_password_twice", "2024-01-17-weekly-meeting-notes", "docs/getting-started/installation",
        "HttpServletRequestWrapperV2", "customer_order_history_2023", "abababababababababababab",
        "continuous-integration-pipeline", "XMLHttpRequestEventTarget", "en/latest/reference/configuration",
        "background_task_queue_worker_3",
    ]
    rows = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(ordinary)], "doc_id long, text string")
    alarms = secrets.find_secrets(rows, *models).where("size(found) > 0")
    # One in twenty is let pass: the models learn from the words of a small corpus.
    assert len([ordinary[r.doc_id] for r in alarms.collect()]) <= 1


def test_many_matches_in_one_text(spark, models):
    text = " ".join(f"token=abcdefgh{i}" for i in range(20_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    known = secrets._listed(secrets.F.filter("found", lambda s: s["kind"] < 3)).alias("spans")
    assert secrets.find_secrets(rows, *models).select(known).first()[0] == known_spans(text)


def test_query_counts_every_kind(spark, tmp_path):
    texts = ["token=abcdefgh1 AKIA" + "Q1" * 8 + " " + "0f" * 16 + " secret: abcdefgh2 " + "1e" * 20, "AKIA" + "Q1" * 8, "plain", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secrets.run_find_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = known_spans(text)
        kinds = [span.split(":")[0] for span in spans.split(",")]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(kinds.count(k) for k in ("assign", "access", "hex"))
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
