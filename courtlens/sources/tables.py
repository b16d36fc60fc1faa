"""Declared schemas of the input tables and a scan that never infers.

Every scan names its schema, so a drifting file fails loudly instead of
silently changing types, and Catalyst can prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


METRIC_LABELS = _schema(("fta", S), ("rearrest", S), ("revocation", S), ("fta_bar", S),
                        ("rearrest_bar", S), ("revocation_bar", S), ("fta_bad", B),
                        ("rearrest_bad", B), ("revocation_bad", B))
CITY_STATS = _schema(("annual_arrests", L), ("annual_felony_arrests", L), ("annual_dispositions", L),
                     ("label", S), ("note", S), ("source", S))
SNAPSHOT_JUDGE = _schema(("id", S), ("name", S), ("court", S), ("total_cases", L), ("fta_count", L),
                         ("rearrest_count", L), ("revocation_count", L), ("position_type", S),
                         ("education", T.ArrayType(S)))
POSITION = _schema(("position_type", S), ("court_full_name", S))

SCHEMAS: dict[str, T.StructType] = {
    "hearing_calendar": _schema(("hearing_id", L), ("case_number", S), ("assigned_judge_canonical_name", S),
                                ("assigned_judge_is_placeholder", I), ("hearing_start", TS),
                                ("department", S), ("hearing_type", S)),
    "docket_entries": _schema(("entry_id", L), ("case_number", S), ("proceeding", S), ("entry_date", S),
                              ("recorded_at", TS)),
    "court_cases": _schema(("case_number", S), ("defendant_name", S), ("filed_date", S), ("case_type", S),
                           ("charge_description", S)),
    "judicial_assignments": _schema(("assignment_id", L), ("judge_canonical_name", S), ("department_label", S),
                                    ("designation", S), ("effective_start", S), ("is_placeholder_judge", I)),
    "arraignments": _schema(("internal_case_id", S), ("arraign_date", S), ("county_name", S), ("court_name", S),
                            ("judge_name", S), ("top_charge_at_arraign", S),
                            ("warrant_ordered_btw_arraign_and_dispo", S), ("rearrest", S),
                            ("remanded_to_jail_at_arraign", S), ("release_decision_at_arraign", S)),
    "disposition_records": _schema(("record_id", L), ("feed", S), ("case_id", S), ("judge", S),
                                   ("disposition", S), ("case_status", S), ("disposition_date", S)),
    "incidents": _schema(("incident_id", L), ("feed", S), ("occurred_at", TS), ("reported_at", TS),
                         ("law_cat_cd", S), ("offense_desc", S), ("disposition_description", S),
                         ("respondent_type", S), ("hearing_result", S)),
    "people_registry": _schema(("id", L), ("name_first", S), ("name_middle", S), ("name_last", S),
                               ("name_suffix", S), ("gender", S), ("date_dob", S), ("dob_city", S),
                               ("dob_state", S), ("has_photo", B), ("political_affiliations", T.ArrayType(S)),
                               ("educations", T.ArrayType(S)), ("positions", T.ArrayType(POSITION))),
    "kb_bindings": _schema(("seq", L), ("entity", S), ("name", S), ("occupation", S), ("dob", S),
                           ("birthplaceLabel", S), ("educationLabel", S)),
    "court_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "opinions": _schema(("doc_id", L), ("court", S), ("decided", S), ("text", S)),
    "judge_outcome_feed": _schema(("id", L), ("name", S), ("total_cases", L), ("failure_to_appear_count", L),
                                  ("new_arrest_count", L), ("revocation_count", L)),
    "snapshot_uploads": _schema(("upload_id", L), ("slug", S), ("city", S), ("state", S), ("source", S),
                                ("snapshot_at", TS), ("landed_at", TS), ("last_fresh_data", TS), ("status", S),
                                ("total_cases", L), ("total_fta", L), ("total_rearrests", L),
                                ("total_revocations", L), ("metric_labels", METRIC_LABELS),
                                ("city_stats", CITY_STATS), ("judges", T.ArrayType(SNAPSHOT_JUDGE))),
}

# Columns that identify a delivered row; rows equal in them are re-delivered copies.
DELIVERY_KEYS = {
    "hearing_calendar": ["hearing_id"],
    "docket_entries": ["entry_id"],
    "arraignments": None,          # copies are counted as the file delivers them
    "disposition_records": None,   # idem
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
