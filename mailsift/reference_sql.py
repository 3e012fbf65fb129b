"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the archive tables as views of the same names. They serve
as independent checks of the Spark jobs on small data; the jobs themselves never
run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# query name -> (folder, file, projection over the file's result or None)
_SOURCES = {
    "predict_class": ("plans", "predict_class.sql", None),
    "misclassified": ("plans", "misclassified.sql", None),
    "explode_votes": ("plans", "explode_votes.sql", None),
    "confusion_matrix": ("plans", "confusion_matrix.sql", None),
    "accuracy_kappa": ("plans", "run_totals.sql", "experiment_id, n, accuracy, kappa"),
    "precision_recall_f": ("plans", "run_totals.sql", "experiment_id, precision, recall, f_score"),
    "experiment_scoreboard": ("plans", "run_totals.sql", None),
    "learning_curve": ("plans", "learning_curve.sql", None),
    "format_metrics": ("plans", "format_metrics.sql", None),
    "stream_metrics": ("plans", "learning_curve.sql", None),
    "stateful_map": ("plans", "stateful_map.sql", None),
    "mailbox_monthly_landings": ("plans", "mailbox_monthly_landings.sql", None),
    "custom_source": ("sources", "custom_source.sql", None),
    "member_weights": ("plans", "member_weights.sql", None),
    "describe_ensemble": ("plans", "describe_ensemble.sql", None),
    "ensemble_vote": ("plans", "ensemble_vote.sql", None),
    "poisson_resample": ("plans", "poisson_resample.sql", None),
    "classify_documents_language": ("plans", "classify_documents_language.sql", None),
    "quality_prequential_bayes": ("plans", "quality_prequential_bayes.sql", None),
    "list_mail_files": ("sources", "list_mail_files.sql", None),
    "encode_labels": ("plans", "encode_labels.sql", None),
    "merge_sources": ("plans", "merge_sources.sql", None),
    "warmup_split": ("plans", "warmup_split.sql", None),
    "ingest_validation_report": ("plans", "ingest_validation_report.sql", None),
}


def reference_sql(name: str) -> str:
    folder, file, projection = _SOURCES[name]
    sql = (_HERE / folder / file).read_text()
    body = "\n".join(line for line in sql.splitlines() if not line.startswith("--")).strip()
    if projection:
        return f"SELECT {projection} FROM (\n{body}\n)"
    return body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in _SOURCES}
