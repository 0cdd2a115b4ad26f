"""Report jobs over enriched bookings: selections, exports, channel, room and country reports, KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.labels import compact_number, occupancy_label, one_decimal
from innsight.operators import mapping, reports
from innsight.operators.cleaning import cast_identifiers
from innsight.plans.common import clean_from, enriched_from, fresh_run_id, report_bookings, store_for
from innsight.session import job_dir
from innsight.sources.stages import export_csv
from innsight.sources.tables import read_csv, read_parquet, read_reservations

# The selection used when a report job is run without one: arrivals in the second half of 2019
# through two direct channels.
SAMPLE_SELECTION = {
    "date_col": "arrival", "start": "2019-06-01", "end": "2019-12-31",
    "selections": {"channel_name": ["DIRECTO", "PORTAL WEB"], "status_name": [], "room_type_name": []},
}
# The selection of the executive page when none is given: bookings of spring and summer 2019, same channels.
EXECUTIVE_SELECTION = SAMPLE_SELECTION | {"date_col": "booked_on", "start": "2019-03-01", "end": "2019-08-31"}
FILTER_COLUMNS = ["booking_id", "property_id", "arrival", "channel_name", "status_name", "room_type_name", "fare"]


def _selected(spark: SparkSession, data_dir: str, selection: dict | None) -> DataFrame:
    """Enriched bookings under a selection; by default every facet must be filled."""
    return reports.select_report(report_bookings(spark, data_dir), **(selection or {}))


def _all_or_selected(spark: SparkSession, data_dir: str, selection: dict | None) -> DataFrame:
    """Enriched bookings under a selection; by default all of them."""
    return _selected(spark, data_dir, selection) if selection else report_bookings(spark, data_dir)


def filter_reservations(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Enriched bookings under a report selection (date range on one column and facet lists)."""
    sel = selection or SAMPLE_SELECTION
    return reports.select_report(report_bookings(spark, data_dir), **sel).select(*FILTER_COLUMNS)


def export_filtered_csv(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Write the selected enriched rows as one UTF-8 CSV with a header; return the file read back."""
    sel = selection or SAMPLE_SELECTION
    rows = reports.select_report(report_bookings(spark, data_dir), **sel).drop("arrival_month")
    path = f"{job_dir(spark, 'export_filtered_csv', data_dir)}/{fresh_run_id()}"
    export_csv(rows, path)
    back = read_csv(spark, path, rows.schema)
    return back.select(*FILTER_COLUMNS)


def bookings_by_channel(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Bookings per channel name with each channel's share of channel-attributed bookings."""
    return reports.bookings_by_channel(_all_or_selected(spark, data_dir, selection))


def revenue_by_channel(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Total fare per channel name, highest first."""
    return reports.revenue_by_channel(_all_or_selected(spark, data_dir, selection))


def channel_summary(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Bookings, revenue, mean nights and mean guests per channel, ordered by revenue."""
    return reports.channel_summary(_all_or_selected(spark, data_dir, selection))


def top_channel_trend(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Bookings per booking date for the five channels with most bookings."""
    return reports.top_channel_trend(_all_or_selected(spark, data_dir, selection), k=5)


def executive_kpis(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Headline figures of the default selection: unique bookings, revenue, mean stay and party, guests per room."""
    return reports.executive_kpis(_selected(spark, data_dir, selection))


def cancellation_rate(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Selected rows, cancelled rows and their percentage."""
    return reports.cancellation_rate(_selected(spark, data_dir, selection))


def bookings_by_date(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Bookings per booking date in the default selection."""
    return reports.bookings_by_date(_selected(spark, data_dir, selection))


def nights_by_room_type(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """The twenty room types with the longest mean stay."""
    return reports.nights_by_room_type(_selected(spark, data_dir, selection), k=20)


def revenue_by_room_type(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Total fare per room type, highest first."""
    return reports.revenue_by_room_type(_selected(spark, data_dir, selection))


def stay_length_histogram(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Stays by length in nights, one to ten, longer stays in one last bucket."""
    return reports.stay_length_histogram(_selected(spark, data_dir, selection), cap=10)


def guest_composition(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Total adults and total minors, as two rows."""
    return reports.guest_composition(_selected(spark, data_dir, selection))


def bookings_by_country(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Bookings per mapped guest country with shares among mapped bookings."""
    return reports.bookings_by_country(_selected(spark, data_dir, selection))


def executive_kpis_by_property(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """The headline figures and cancellation percentage for every property at once."""
    return reports.executive_kpis_by_property(_selected(spark, data_dir, selection))


def executive_kpi_labels(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Display texts of the headline figures."""
    k = reports.executive_kpis(_selected(spark, data_dir, selection))
    return k.select(
        compact_number(F.col("unique_bookings")).alias("bookings_label"),
        compact_number(F.col("revenue"), currency=True).alias("revenue_label"),
        one_decimal(F.col("mean_nights")).alias("nights_label"),
        F.col("mean_guests").cast("string").alias("guests_label"),
        occupancy_label(F.col("guests_per_room")).alias("room_label"),
    )


def executive_report(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Headline figures and every breakdown of one selection, one row per section and item."""
    return reports.executive_report(_selected(spark, data_dir, selection or EXECUTIVE_SELECTION))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest booking, arrival and departure, and across all three."""
    return reports.date_bounds(clean_from(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of each report filter (channel, status and room-type names)."""
    return reports.facet_values(report_bookings(spark, data_dir))


def reservation_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` raw rows by booking id, change time and load time."""
    raw = read_reservations(spark, data_dir).select("booking_id", "last_changed_at", "loaded_at")
    out = reports.preview(raw, ["booking_id", "last_changed_at", "loaded_at"], n)
    return out.select("side", "position", "booking_id", "last_changed_at", "loaded_at")


# Id columns shown as text in reports.
REPORT_ID_COLUMNS = ["booking_id", "room_type_id", "channel_id", "country_id", "package_id", "agency_id"]


def load_report_table(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Read the enriched table for reports (refusing an empty one) with ids as decimal text.

    Without ``uri`` the enriched table is first written by the enrichment job.
    """
    if uri is None:
        store = store_for(spark, "enrich_reservations", data_dir)
        run = fresh_run_id()
        store.save(enriched_from(spark, data_dir), run, "enriched")
        uri = store.completed(run)["enriched"]
    table = read_parquet(spark, uri, require_rows=True, name="enriched reservations")
    return cast_identifiers(table, REPORT_ID_COLUMNS).select("booking_id", "property_id", "room_type_id", "channel_id", "country_id",
                        "package_id", "agency_id", "status_id", "fare")


def key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channel id and name pairs among enriched bookings."""
    return mapping.key_mapping(report_bookings(spark, data_dir), "channel_id", "channel_name")


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ids carrying more than one name, with rows per name."""
    return mapping.dependency_violations(report_bookings(spark, data_dir), "channel_id", "channel_name")


def top_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent channel id and name pairs."""
    return mapping.top_key_pairs(report_bookings(spark, data_dir), "channel_id", "channel_name", k=10)
