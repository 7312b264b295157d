"""Data quality checks for a scheduler to run after the nightly job."""

from newsledger.operators.audits import find_source_drift
from newsledger.operators.quality import (
    DataQualityError,
    run_feature_checks,
    run_history_checks,
    require_checks_passed,
)
from newsledger.sources.warehouse import Warehouse


def check_warehouse(warehouse: Warehouse) -> None:
    """Raise ``DataQualityError`` unless both tables pass their checks and match at the history's source version.

    Missing values in columns other than the id fail only if the feature table was created with ``not_null``.
    """
    features = warehouse.features
    history = warehouse.history
    checks = run_feature_checks(features.read())
    if not features.head().info["not_null"]:
        checks = checks.where(checks["check_name"].endswith("_id"))
    require_checks_passed(checks)
    if not history.is_loaded():
        return

    history_commit = history.head()
    # Deleted features have no current row by design. The drift check below catches current rows that are actually missing.
    require_checks_passed(
        run_history_checks(history.read(history_commit)).where(
            "check_name <> 'no_current'"
        )
    )
    drift = find_source_drift(
        features.read(history_commit.info["source_version"]),
        history.open_rows(history_commit),
    )
    if findings := dict(drift.groupBy("finding").count().collect()):
        raise DataQualityError(
            f"ids on which the history and the table disagree: {findings}"
        )
