"""The declared data checks of the lodging models, and the suite that runs them all.

Three checks are warnings (orphan calendar nights, orphan change events and
orphan fact nights); the other 51 are errors. A check reports violations and
never stops a build; the caller decides whether an error blocks a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.operators import quality as Q
from staymart.plans import models as M

ERROR, WARN = Q.SEVERITY_ERROR, Q.SEVERITY_WARN


# ---------------------------------------------------------------- single checks

def listing_id_unique(listings: DataFrame) -> DataFrame:
    """Raw listing ids held by two or more rows (NULL ids ignored): id, n."""
    return Q.unique(listings, "id").select("id", "n")


def listing_required_fields(listings: DataFrame) -> DataFrame:
    """Raw listing rows missing a host id or a neighborhood: id, column (one row per miss)."""
    found = Q.missing_columns(listings, ["host_id", "neighborhood"], ["id"])
    return found.select("id", "column")


def calendar_grain(calendar: DataFrame) -> DataFrame:
    """Raw (listing_id, date) pairs held by two or more rows: listing_id, date, n."""
    return Q.unique_combination(calendar, ["listing_id", "date"]).select("listing_id", "date", "n")


def room_type_accepted(stg_list: DataFrame) -> DataFrame:
    """Clean room types outside the four accepted ones, compared exactly: room_type, n."""
    return Q.accepted_values(stg_list, "room_type", M.ACCEPTED_ROOM_TYPES).select("room_type", "n")


def calendar_values(stg_cal: DataFrame) -> DataFrame:
    """Clean calendar rows per failed value check: listing_id, date, check.

    Checks: date, availability and price present; price not negative (a NULL
    price fails only the presence check).
    """
    names = F.array(
        F.when(F.col("date").isNull(), F.lit("date_not_null")),
        F.when(F.col("is_available").isNull(), F.lit("is_available_not_null")),
        F.when(F.col("price").isNull(), F.lit("price_not_null")),
        F.when(F.col("price") < 0, F.lit("price_non_negative")),
    )
    return stg_cal.select("listing_id", "date",
                          F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check"))


def calendar_orphans(stg_cal: DataFrame, stg_list: DataFrame) -> DataFrame:
    """Clean calendar listings absent from the clean listings: listing_id, nights (a warning)."""
    return Q.relationships(stg_cal, "listing_id", stg_list, "listing_id", measure="nights")


def changelog_orphans(stg_changes: DataFrame, stg_list: DataFrame) -> DataFrame:
    """Change-log listings absent from the clean listings: listing_id, events (a warning)."""
    return Q.relationships(stg_changes, "listing_id", stg_list, "listing_id", measure="events")


def longest_stay_listing_exists(longest: DataFrame, dim: DataFrame) -> DataFrame:
    """Longest-stay rows whose listing is not in the dimension: listing_id, longest_possible_stay."""
    ids = dim.select("listing_id").where(F.col("listing_id").isNotNull())
    return longest.join(ids, "listing_id", "left_anti").select("listing_id", "longest_possible_stay")


def span_overlap(spans: DataFrame) -> DataFrame:
    """Spans that are inverted or overlap the listing's previous span."""
    return Q.span_overlap(spans, "listing_id")


def changelog_required(changelog: DataFrame) -> DataFrame:
    """Raw change rows per missing column: listing_id, change_at, column."""
    found = Q.missing_columns(changelog, ["listing_id", "change_at", "amenities"],
                              ["listing_id", "change_at"])
    return found.select("listing_id", "change_at", "column")


# ---------------------------------------------------------------- the suite

@dataclass
class Relation:
    """Checks declared on one relation.

    Row checks (NULLs, accepted values, expressions) are counted together in one
    pass over the relation; grouping checks each get their own DataFrame.
    """

    name: str
    df: DataFrame
    row_checks: list[tuple[str, str | None, str, Column]] = field(default_factory=list)
    grouped: list[Q.Check] = field(default_factory=list)

    def not_null(self, *columns: str) -> "Relation":
        for c in columns:
            self.row_checks.append(("not_null", c, ERROR, F.col(c).isNull()))
        return self

    def accepted(self, column: str, values: tuple) -> "Relation":
        bad = F.col(column).isNotNull() & ~F.col(column).isin(*values)
        self.row_checks.append(("accepted_values", column, ERROR, bad))
        return self

    def expression(self, column: str, predicate: Column) -> "Relation":
        self.row_checks.append(("expression_is_true", column, ERROR, ~F.coalesce(predicate, F.lit(True))))
        return self

    def add(self, name: str, column: str | None, severity: str, violations: DataFrame) -> "Relation":
        self.grouped.append(Q.Check(self.name, name, column, severity, violations))
        return self

    def summary(self) -> DataFrame | None:
        if not self.row_checks:
            return None
        counts = self.df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, _, cond) in
                               enumerate(self.row_checks)])
        rows = [F.struct(F.lit(self.name).alias("relation"), F.lit(kind).alias("check"),
                         F.lit(col).cast("string").alias("column"), F.lit(sev).alias("severity"),
                         F.col(f"c{i}").alias("failures"))
                for i, (kind, col, sev, _) in enumerate(self.row_checks)]
        return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def declared_relations(lodging) -> list[Relation]:
    """The 54 checks declared over the three sources and ten models."""
    L = lodging
    accepted_rooms = M.ACCEPTED_ROOM_TYPES
    src_listings = (Relation("source listings", L.listings)
                    .not_null("host_id", "neighborhood")
                    .add("unique", "id", ERROR, Q.unique(L.listings, "id", F.col("id").isNotNull())))
    src_calendar = Relation("source calendar", L.calendar).not_null("date")
    src_changes = Relation("source amenities_changelog", L.changelog).not_null(
        "listing_id", "change_at", "amenities")
    stg_list = (Relation("stg_listings", L.stg_listings)
                .not_null("listing_id", "host_id", "neighborhood", "room_type")
                .accepted("room_type", accepted_rooms)
                .add("unique", "listing_id", ERROR, Q.unique(L.stg_listings, "listing_id")))
    stg_cal = (Relation("stg_calendar", L.stg_calendar)
               .not_null("listing_id", "date", "is_available", "price")
               .accepted("is_available", (True, False))
               .expression("price", F.col("price") >= 0)
               .add("unique_combination", "listing_id, date", ERROR,
                    Q.unique_combination(L.stg_calendar, ["listing_id", "date"]))
               .add("relationships", "listing_id", WARN,
                    Q.relationships(L.stg_calendar, "listing_id", L.stg_listings, "listing_id")))
    stg_changes = (Relation("stg_amenities_changelog", L.stg_amenities_changelog)
                   .not_null("listing_id", "change_ts")
                   .add("relationships", "listing_id", WARN,
                        Q.relationships(L.stg_amenities_changelog, "listing_id", L.stg_listings,
                                        "listing_id")))
    spans = (Relation("int_amenities_changelog_spanned", L.spans)
             .not_null("listing_id", "valid_from", "valid_to")
             .add("unique_combination", "listing_id, valid_from", ERROR,
                  Q.unique_combination(L.spans, ["listing_id", "valid_from"]))
             .add("no_overlapping_windows", None, ERROR, Q.span_overlap(L.spans, "listing_id")))
    daily = (Relation("int_daily_listing_amenities", L.daily_amenities)
             .not_null("listing_id", "date")
             .add("unique_combination", "listing_id, date", ERROR,
                  Q.unique_combination(L.daily_amenities, ["listing_id", "date"])))
    dim = (Relation("dim_listings", L.dim_listings)
           .not_null("listing_id", "neighborhood", "room_type")
           .accepted("room_type", accepted_rooms)
           .add("unique", "listing_id", ERROR, Q.unique(L.dim_listings, "listing_id")))
    fact = (Relation("fct_daily_listing_performance", L.fact)
            .not_null("date", "listing_id", "is_available", "price")
            .accepted("is_available", (True, False))
            .expression("price", F.col("price") >= 0)
            .add("unique_combination", "listing_id, date", ERROR,
                 Q.unique_combination(L.fact, ["listing_id", "date"]))
            .add("relationships", "listing_id", WARN,
                 Q.relationships(L.fact, "listing_id", L.dim_listings, "listing_id")))
    revenue = (Relation("rpt_amenity_revenue_monthly", L.amenity_revenue_monthly)
               .not_null("month", "has_ac")
               .add("unique_combination", "month, has_ac", ERROR,
                    Q.unique_combination(L.amenity_revenue_monthly, ["month", "has_ac"])))
    pricing = L.neighborhood_pricing_change()
    price_change = (Relation("rpt_neighborhood_pricing_change", pricing)
                    .not_null("neighborhood")
                    .add("unique", "neighborhood", ERROR, Q.unique(pricing, "neighborhood")))
    longest = L.picky_renter_longest_stay
    stay = (Relation("rpt_picky_renter_longest_stay", longest)
            .not_null("listing_id", "longest_possible_stay")
            .add("unique", "listing_id", ERROR, Q.unique(longest, "listing_id"))
            .add("relationships", "listing_id", ERROR,
                 Q.relationships(longest, "listing_id", L.dim_listings, "listing_id")))
    return [src_listings, src_calendar, src_changes, stg_list, stg_cal, stg_changes, spans, daily,
            dim, fact, revenue, price_change, stay]


def check_suite(lodging) -> DataFrame:
    """Run every declared check: one row per check with its outcome (pass, warn or error).

    Columns: relation, check, column, severity, failures, outcome. Row checks of
    a relation are counted together in one pass over it.
    """
    relations = declared_relations(lodging)
    counted = [s for s in (rel.summary() for rel in relations) if s is not None]
    grouped = [c for rel in relations for c in rel.grouped]
    return Q.summarize(grouped, counted)
