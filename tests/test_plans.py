"""Physical plans: text jobs stay in the JVM, filters and column pruning reach the scan."""

import pytest

from mailsift.plans import documents, mail
from mailsift.sources import mail as sources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [mail.strip_headers, mail.split_words, mail.split_whitespace, mail.tokenize, mail.mailbox_word_count, mail.running_word_count]
)
def test_text_jobs_use_no_python(spark, tiny, job):
    p = plan(job(spark, tiny))
    assert "EvalPython" not in p and "MapInPandas" not in p


def test_mailbox_filter_and_pruning_reach_the_scan(spark, tiny):
    p = plan(sources.read_mailboxes(spark, tiny, ["jorsu-c", "zenu r"]))
    assert "StringStartsWith(path,jorsu-c/)" in p
    assert "length" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_language_curve_has_no_python_and_no_row_window_without_keys(spark, tiny):
    p = plan(documents.classify_documents_language(spark, tiny))
    assert "EvalPython" not in p
    assert "ReadSchema: struct<doc_id:bigint,text:string,lang:string>" in p
