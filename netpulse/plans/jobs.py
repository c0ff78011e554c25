"""Jobs over a folder of tables stored as ``<folder>/<name>.parquet``.

Each function takes the session and the folder and returns a lazy DataFrame; they are the
named entry points of the package. Inputs are read with their declared schemas so only the
needed columns are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse import schemas
from netpulse.operators import (
    activity_patterns,
    answer_checks,
    chunks,
    enrich,
    insights,
    latest,
    lookup,
    outages,
    quality,
    questions,
    reports,
    retrieval,
    suggestions,
    timeline,
    traffic,
)
from netpulse.operators.generation import materialise
from netpulse.operators.prompts import build_prompts as _build_prompts
from netpulse.operators.prompts import request_records as _request_records
from netpulse.plans.answering import retrieval_log
from netpulse.session import apply_required_conf, ensure_checkpoint_dir, run_dir
from netpulse.sources.csv_lines import ingest_log_files as _ingest_log_files
from netpulse.sources.csv_lines import log_file_rejects as _log_file_rejects
from netpulse.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, folder, "activity_log", schemas.ACTIVITY_LOG)


def _devices(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, folder, "device_info", schemas.DEVICE_INFO)


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, folder, "questions", schemas.QUESTIONS)


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return chunks.decode_chunk_lines(read_table(spark, folder, "chunk_lines", schemas.CHUNK_LINES))


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, folder, "chunk_arrivals", schemas.CHUNK_ARRIVALS)


def _parsed(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    return questions.parse_questions(_questions(spark, folder), keep_text=keep_text)


def _retrieval_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest log rows, checkpointed once: every question lookup reads only
    these, so the question jobs scan the full log a single time."""
    ensure_checkpoint_dir(spark)
    return retrieval_log(_logs(spark, folder))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich(_logs(spark, folder), _devices(spark, folder))


# --- enriched activity -----------------------------------------------------------------

def status_summary_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Online, offline and standby counts per device, model and location, straight from the log and inventory."""
    return reports.status_summary(_logs(spark, folder), _devices(spark, folder))


def status_summary_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts and active devices per location."""
    return reports.status_summary_by(_logs(spark, folder), _devices(spark, folder), "location")


def status_summary_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts and active devices per device model, as stored."""
    return reports.status_summary_by(_logs(spark, folder), _devices(spark, folder), "device_model")


def daily_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts per device and UTC day."""
    return reports.daily_device_status(_logs(spark, folder), _devices(spark, folder))


def render_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched event as one readable status line with Python-style UTC time text."""
    return reports.render_status_lines(_enriched(spark, folder))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest enriched row: its current status."""
    return latest.latest_status(_logs(spark, folder), _devices(spark, folder))


def status_as_of(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Status as of ``as_of``; by default the midpoint of the log's time range."""
    logs = _logs(spark, folder)
    if as_of is None:
        span = logs.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
        mid = F.timestamp_micros(
            ((F.unix_micros(F.col("lo")) + F.unix_micros(F.col("hi"))) / 2).cast("long")
        )
        return latest.status_as_of(logs, _devices(spark, folder), span.select(mid).scalar())
    return latest.status_as_of(logs, _devices(spark, folder), F.lit(as_of))


def currently_online_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose newest enriched row says online, with when they were last seen."""
    return latest.currently_online_devices(_logs(spark, folder), _devices(spark, folder))


def current_status_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per location and current status."""
    return latest.current_status_by_location(_logs(spark, folder), _devices(spark, folder))


def stale_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices silent for more than a day before the newest activity of the whole log."""
    return latest.stale_devices(_logs(spark, folder), _devices(spark, folder))


def lookup_activity(spark: SparkSession, folder: str, column: str | None = "status", value: str | None = "offline",
                    like: bool = False, limit: int | None = None, order_column: str | None = "timestamp",
                    descending: bool = True) -> DataFrame:
    """Every offline event, newest first, unless other lookup parameters are given."""
    return lookup.lookup_activity(_enriched(spark, folder), column, value, like, limit, order_column, descending)


def model_search(spark: SparkSession, folder: str, term: str = "Router", case_sensitive: bool = True) -> DataFrame:
    """Enriched events whose model contains a term (LIKE, case-sensitive by default)."""
    return lookup.model_search(_enriched(spark, folder), term, case_sensitive)


def orphan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows the enrichment drops: missing or unknown device id, with the reason."""
    return enrich.orphan_logs(_logs(spark, folder), _devices(spark, folder))


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory devices that never appear in the log."""
    return enrich.silent_devices(_logs(spark, folder), _devices(spark, folder))


# --- raw log quality and traffic -------------------------------------------------------

def dimension_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows breaking the table's constraints: missing or repeated id, missing model or location."""
    return quality.dimension_violations(_devices(spark, folder))


def duplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log ids with several rows, telling exact re-sends from conflicting versions."""
    return quality.duplicate_logs(_logs(spark, folder))


def dedupe_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log id, the most recently received version."""
    return quality.dedupe_logs(_logs(spark, folder))


def unlisted_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Status values outside the vocabulary, with rows and devices."""
    return quality.unlisted_statuses(_logs(spark, folder))


def top_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 device ids with most log rows."""
    return quality.top_active_devices(_logs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received more than an hour after their event, with the delay."""
    return quality.late_arrivals(_logs(spark, folder))


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and reporting devices per UTC hour and status."""
    return traffic.hourly_status_counts(_logs(spark, folder))


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting devices per UTC day (HyperLogLog++)."""
    return traffic.approx_daily_active_devices(_logs(spark, folder))


def delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 delivery delay per UTC day."""
    return traffic.delivery_delay_quantiles(_logs(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each device moves from one status to another."""
    return timeline.status_transition_counts(_logs(spark, folder))


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged status per device, with start, end and event count."""
    return timeline.status_intervals(_logs(spark, folder))


def uptime_share(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per status over closed periods and the online share of each device."""
    return timeline.uptime_share(_logs(spark, folder))


def open_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Devices currently in an offline period: since when and for how many hours."""
    return timeline.open_outages(_logs(spark, folder), _devices(spark, folder))


def flapping_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device hours with three or more status changes."""
    return timeline.flapping_devices(_logs(spark, folder))


def _log_files(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, folder, "log_files", schemas.LOG_FILES)


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log rows parsed by position from raw collector CSV lines."""
    return _ingest_log_files(_log_files(spark, folder))


def log_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Collector CSV lines that are short, long, badly timed or under a reordered header."""
    return _log_file_rejects(_log_files(spark, folder))


# --- questions ---------------------------------------------------------------------------

def validate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected chat questions, written as separate tables and read back together."""
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "validated-questions")
    checked = questions.validate_questions(_questions(spark, folder))
    accepted, rejected = questions.write_split_questions(checked, out)
    return accepted.union(rejected)


def parse_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Intent, first device id and first model term of each accepted question."""
    return _parsed(spark, folder)


def frequent_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Messages asked under two or more question ids, ignoring case and outer spaces."""
    return questions.frequent_questions(_questions(spark, folder))


def route_questions(spark: SparkSession, folder: str, case_sensitive: bool = True) -> DataFrame:
    """One of eight answer branches per accepted question."""
    return retrieval.route_questions(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder), case_sensitive)


def retrieve_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """For questions naming a device id, that device's newest enriched row."""
    return retrieval.retrieve_by_id(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder))


def retrieve_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """For model searches, the distinct devices among the term's five newest rows."""
    return retrieval.retrieve_by_model(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder), True)


def retrieve_by_model_ci(spark: SparkSession, folder: str) -> DataFrame:
    """The model search ignoring letter case."""
    return retrieval.retrieve_by_model(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder), False)


def newest_rows_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest enriched rows for each asked model term."""
    return retrieval.newest_rows_per_term(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder))


def question_contexts(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    """Branch, listed devices and context text per accepted question."""
    return retrieval.question_contexts(
        _parsed(spark, folder, keep_text=True), _retrieval_logs(spark, folder), _devices(spark, folder), keep_text=keep_text
    )


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The model prompt per accepted question."""
    return _build_prompts(question_contexts(spark, folder, keep_text=True))


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming generation request (JSON) per prompt."""
    return _request_records(build_prompts(spark, folder))


def branch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per answer branch, rejected ones as their own group."""
    return insights.branch_counts(_questions(spark, folder), _parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder))


def asked_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions naming each device id, whether it has activity, and its rank."""
    return insights.asked_device_counts(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder))


def missing_device_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Asked device ids without activity, and whether the inventory lists them."""
    return insights.missing_device_requests(_parsed(spark, folder), _retrieval_logs(spark, folder), _devices(spark, folder))


# --- model streams ---------------------------------------------------------------------

def decode_chunk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Model chunk lines decoded into text, error, invalid or skipped chunks."""
    return _chunks(spark, folder)


def gate_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Answer frames with the model's reasoning prefix removed and errors as frames."""
    return chunks.gate_chunks(_chunks(spark, folder))


def assemble_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's final answer up to its first error."""
    return chunks.assemble_answers(_chunks(spark, folder))


def frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame as an NDJSON record with either a text or an error field, also written as text files."""
    ensure_checkpoint_dir(spark)
    records = materialise(chunks.frame_records(chunks.gate_chunks(_chunks(spark, folder))), "frame-records")
    chunks.write_frame_records(records, run_dir(spark, "frame-files"))
    return records


def request_stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: chunk counts by kind, whether reasoning closed, answer length, leaked tags."""
    return chunks.request_stream_stats(_chunks(spark, folder))


def stream_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream errors by message, with lines, requests and first-line errors."""
    return chunks.stream_error_counts(_chunks(spark, folder))


def question_answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: time from first to last chunk, longest wait, and time until text was visible."""
    return answer_checks.question_answer_latency(_arrivals(spark, folder))


def check_stored_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether stored answers about single devices agree with the devices' newest status."""
    return answer_checks.check_stored_answers(retrieve_by_id(spark, folder), assemble_answers(spark, folder))


def model_load_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks delivered and answers in progress at once, per minute, to size the model service."""
    return traffic.model_load_by_minute(_arrivals(spark, folder))


# --- outages and activity patterns -------------------------------------------------------

def location_outage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most devices offline at once per location and day: power cuts and failed uplinks."""
    return outages.location_outage_peaks(_logs(spark, folder), _devices(spark, folder))


def devices_failing_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of devices that keep going offline in the same quarter hours: shared uplinks and power supplies."""
    ensure_checkpoint_dir(spark)
    return outages.devices_failing_together(_logs(spark, folder))


def outage_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Outages that users asked about while they lasted, and how soon."""
    return outages.outage_questions(_parsed(spark, folder), _arrivals(spark, folder), _logs(spark, folder))


def unusual_device_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a device reported far more or less than usual at that time of day."""
    return activity_patterns.unusual_device_hours(_logs(spark, folder))


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a device reported without pausing for over an hour, and the pause before each."""
    return activity_patterns.reporting_sessions(_logs(spark, folder))


def active_devices_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices for every range of days, from daily summaries stored first."""
    ensure_checkpoint_dir(spark)
    path = run_dir(spark, "daily-devices")
    activity_patterns.store_daily_devices(_logs(spark, folder), path)
    return activity_patterns.active_devices_by_range(spark, path)


def suggest_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar active ids for each id that users asked about in vain."""
    return suggestions.suggest_device_ids(missing_device_requests(spark, folder), _logs(spark, folder), _devices(spark, folder))
