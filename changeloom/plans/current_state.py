"""Current-state tables of the three captured tables, and the reports that
join or summarise them.

Joins between current states are plain equi-joins: adaptive execution turns a
join into a broadcast only when the runtime size of the smaller side is under
the broadcast threshold, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.cdc import source_time
from changeloom.functions.payload import has_field, payload_text
from changeloom.operators.analytics import approx_distinct, denied_count, rate_pct
from changeloom.operators.conform import active, current_state, typed_field, with_deleted_flag
from changeloom.operators.decode import change_events, distinct_messages, event_order
from changeloom.operators.latest import latest_per_key
from changeloom.operators.specs import CLAIMS, MEMBERS, PROVIDERS
from changeloom.plans.claims_reports import current_claims, live_claims
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages, read_earliest_extract
from changeloom.plans.monitoring import PERCENTILE_ACCURACY

CLAIM_STATE_COLUMNS = ("claim_id", "member_id", "provider_npi", "service_date", "billed_amount", "paid_amount",
                       "claim_status", "claim_type", "cdc_op", "captured_at", "_deleted")


def _events(spark, data_dir, specs):
    return change_events(read_change_messages(spark, data_dir), specs)


def current_claim_state(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed newest change of every claim, deletes included, flagged. The decoded
    events are staged first; the table is ranked from them and written to
    ``output`` or a fresh folder."""
    staged = materialize(spark, _events(spark, data_dir, [CLAIMS]), "claim-events")
    return materialize(spark, current_state(staged, CLAIMS).select(*CLAIM_STATE_COLUMNS), "current-claims",
                       output=output)


def claims_bootstrap_from_extract(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Start the current claims table from the earliest full extract and replay the log
    from that day on, then write it.

    The cut is the extract's date at midnight (UTC). Changes before it are in the extract
    already and untimed ones cannot be placed, so the log may be trimmed at the cut."""
    extract = read_earliest_extract(spark, data_dir, "claim_extracts").dropDuplicates(["claim_id"])
    cut = F.col("extract_date").cast("timestamp_ntz")
    values = [c for c in CLAIM_STATE_COLUMNS if c not in ("claim_id", "cdc_op", "captured_at", "_deleted")]
    base = extract.select("claim_id", F.struct(*values, F.lit("SNAPSHOT").alias("cdc_op"), cut.alias("captured_at"),
                                               F.lit(False).alias("_deleted")).alias("base"))
    events = _events(spark, data_dir, [CLAIMS]).filter(F.col("captured_at") >= extract.select(F.max(cut)).scalar())
    changed = current_state(events, CLAIMS).select(
        "claim_id", F.struct(*[c for c in CLAIM_STATE_COLUMNS if c != "claim_id"]).alias("changed"))
    state = base.join(changed, "claim_id", "full").select("claim_id", F.coalesce("changed", "base").alias("row"))
    return materialize(spark, state.select("claim_id", "row.*"), "bootstrapped-claims", output=output)


def member_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed newest change of every member, deletes included, flagged."""
    return current_state(_events(spark, data_dir, [MEMBERS]), MEMBERS)


def provider_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed newest change of every provider, deletes included, flagged."""
    return current_state(_events(spark, data_dir, [PROVIDERS]), PROVIDERS)


def claim_state_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Every claim as it stood at ``as_of`` (UTC): the newest timed event at or
    before that instant. Untimed events cannot be placed and are left out."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    ev = _events(spark, data_dir, [CLAIMS]).filter(F.col("captured_at") <= cutoff)
    return current_state(ev, CLAIMS).select(*CLAIM_STATE_COLUMNS)


def promote_submission_channel(spark: SparkSession, data_dir: str, name: str = "submission_channel") -> DataFrame:
    """Promote a payload field that appeared later to a typed column of the
    current claims, read straight from staged payloads (older events give
    NULL) with no re-ingest."""
    ev = _events(spark, data_dir, [CLAIMS])
    latest = latest_per_key(ev, ["id"], event_order(),
                            ["cdc_op", "captured_at", payload_text(F.col("payload"), name).alias(name)])
    return latest.select(F.col("id").alias("claim_id"), "cdc_op", "captured_at", name)


def provider_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider current state with source defaults applied to omitted columns:
    ``network_flag`` absent becomes ``'IN'``, an explicit JSON null stays NULL."""
    ev = _events(spark, data_dir, [PROVIDERS])
    p = F.col("payload")
    flag_present = has_field(p, "network_flag")
    default = dict(PROVIDERS.defaults)["network_flag"]
    latest = latest_per_key(
        ev, ["id"], event_order(),
        [payload_text(p, "provider_name").alias("provider_name"), payload_text(p, "specialty").alias("specialty"),
         F.when(flag_present, payload_text(p, "network_flag")).otherwise(F.lit(default)).alias("network_flag"),
         payload_text(p, "state").alias("state"), "cdc_op", (~flag_present).alias("defaulted")])
    return latest.select(F.col("id").alias("provider_npi"), "provider_name", "specialty", "network_flag", "state",
                         "cdc_op", "defaulted")


def _claim_value_columns():
    p = F.col("payload")
    return [typed_field(p, n, k).alias(n) for n, k in
            (("member_id", "text"), ("provider_npi", "text"), ("service_date", "date"),
             ("billed_amount", "money"), ("paid_amount", "money"), ("claim_status", "text"),
             ("claim_type", "text"))]


def deleted_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose newest event is a delete: when, how many deletes, and the
    values of the newest non-delete event before it (all NULL if none).

    One de-duplication shuffle by message id, then one aggregate per claim
    (combined map-side): ``max_by`` over all events finds the newest, and
    ``max_by`` with the ordering nulled for deletes finds the newest
    non-delete, since rows with a NULL ordering are skipped.
    """
    ev = _events(spark, data_dir, [CLAIMS])
    is_delete = F.col("cdc_op") == "DELETE"
    values = F.struct(*_claim_value_columns())
    ev = distinct_messages(ev.select("topic", "partition", "offset", "id", "cdc_op", "captured_at", "ts_ms",
                                     values.alias("v")))
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(event_order())])
    per_claim = ev.groupBy("id").agg(
        F.max_by(F.struct("cdc_op", "captured_at"), order).alias("last"),
        F.max_by(F.col("v"), F.when(~is_delete, order)).alias("v"),
        F.count_if(is_delete).alias("delete_events"),
    )
    gone = per_claim.filter(F.col("last.cdc_op") == "DELETE")
    return gone.select(F.col("id").alias("claim_id"), F.col("last.captured_at").alias("deleted_at"),
                       "v.member_id", "v.provider_npi", "v.service_date", "v.billed_amount", "v.paid_amount",
                       "v.claim_status", "v.claim_type", "delete_events")


def reinserted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with a non-delete event after some delete, with their delete
    count, last delete time and whether they are live now. One aggregate per
    claim, combined map-side: the earliest delete, the newest delete and the
    newest non-delete, compared in source-time order."""
    ev = distinct_messages(_events(spark, data_dir, [CLAIMS])
                           .select("topic", "partition", "offset", "id", "cdc_op", "ts_ms"))
    is_delete = F.col("cdc_op") == "DELETE"
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(event_order())], F.col("ts_ms").alias("ts"))
    per_claim = ev.groupBy("id").agg(
        F.count_if(is_delete).alias("delete_events"),
        F.min(F.when(is_delete, order)).alias("first_delete"),
        F.max(F.when(is_delete, order)).alias("last_delete"),
        F.max(F.when(~is_delete, order)).alias("last_other"),
    )
    return (per_claim.filter(F.col("last_other") > F.col("first_delete"))
            .select(F.col("id").alias("claim_id"), "delete_events",
                    source_time(F.col("last_delete.ts")).alias("last_delete_at"),
                    (F.col("last_other") > F.col("last_delete")).alias("live")))


def _live(df: DataFrame) -> DataFrame:
    return active(df)


def current_states(spark: SparkSession, data_dir: str, specs=(CLAIMS, MEMBERS, PROVIDERS)) -> dict:
    """Current state of several captured tables, each from its own topic's
    messages only. The state is grouped by (topic, key), not by key alone: a join
    on the key then shuffles it anew, and adaptive execution may split a key that
    many rows refer to."""
    out = {}
    for spec in specs:
        events = change_events(read_change_messages(spark, data_dir), [spec])
        typed = [typed_field(F.col("payload"), n, k).alias(n) for n, k in spec.typed]
        latest = latest_per_key(events, ["topic", "id"], event_order(), typed + ["cdc_op", "captured_at"])
        out[spec.name] = with_deleted_flag(latest.drop("topic").withColumnRenamed("id", spec.key))
    return out


def claims_enriched_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live claims with their live member's state and plan and their live
    provider's specialty and network flag."""
    states = current_states(spark, data_dir)
    members = _live(states["members"]).select(
        "member_id", F.col("state").alias("member_state"), F.col("plan_id").alias("member_plan_id"))
    providers = _live(states["providers"]).select(
        "provider_npi", F.col("specialty").alias("provider_specialty"),
        F.col("network_flag").alias("provider_network_flag"))
    out = _live(states["claims"]).join(members, "member_id", "left").join(providers, "provider_npi", "left")
    return out.select("claim_id", "member_id", "provider_npi", "service_date", "claim_status", "paid_amount",
                      "member_state", "member_plan_id", "provider_specialty", "provider_network_flag")


def claims_by_member_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live claims, paid totals and denials by the member's current state."""
    states = current_states(spark, data_dir, (CLAIMS, MEMBERS))
    members = _live(states["members"]).select("member_id", F.col("state").alias("member_state"))
    return (_live(states["claims"]).join(members, "member_id", "left")
            .groupBy("member_state")
            .agg(F.count(F.lit(1)).alias("total_claims"), F.sum("paid_amount").alias("total_paid"),
                 denied_count().alias("denied_count")))


def provider_network_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live claims, paid totals and denials by the provider's network flag."""
    states = current_states(spark, data_dir, (CLAIMS, PROVIDERS))
    providers = _live(states["providers"]).select("provider_npi", "network_flag")
    return (_live(states["claims"]).join(providers, "provider_npi", "left")
            .groupBy("network_flag")
            .agg(F.count(F.lit(1)).alias("total_claims"), F.sum("paid_amount").alias("total_paid"),
                 denied_count().alias("denied_count")))


def provider_specialty_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial rate of live claims by the provider's current specialty."""
    states = current_states(spark, data_dir, (CLAIMS, PROVIDERS))
    providers = _live(states["providers"]).select("provider_npi", "specialty")
    return (_live(states["claims"]).join(providers, "provider_npi", "left")
            .groupBy("specialty")
            .agg(F.count(F.lit(1)).alias("total_claims"), denied_count().alias("denied_count"))
            .withColumn("denial_rate_pct", rate_pct(F.col("denied_count"), F.col("total_claims"))))


def orphan_claim_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live claims whose member or provider id matches no live row."""
    states = current_states(spark, data_dir)
    claims = _live(states["claims"])
    members = _live(states["members"]).select("member_id")
    providers = _live(states["providers"]).select("provider_npi")
    no_member = (claims.filter(F.col("member_id").isNotNull()).join(members, "member_id", "left_anti")
                 .select("claim_id", F.lit("member_id").alias("column"), F.col("member_id").alias("value")))
    no_provider = (claims.filter(F.col("provider_npi").isNotNull()).join(providers, "provider_npi", "left_anti")
                   .select("claim_id", F.lit("provider_npi").alias("column"), F.col("provider_npi").alias("value")))
    return no_member.unionByName(no_provider)


def approx_distinct_members_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per provider over live claims."""
    claims = live_claims(spark, data_dir).filter(F.col("provider_npi").isNotNull() & F.col("member_id").isNotNull())
    return (claims.groupBy("provider_npi")
            .agg(F.count(F.lit(1)).alias("claims"),
                 approx_distinct("member_id").alias("approx_members")))


def billed_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 billed amount per claim type, live claims."""
    claims = live_claims(spark, data_dir).filter(F.col("billed_amount").isNotNull())
    q = F.percentile_approx(F.col("billed_amount").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (claims.groupBy("claim_type").agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
            .select("claim_type", "claims", F.col("q")[0].alias("p50_billed"), F.col("q")[1].alias("p90_billed")))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim of the change-derived current state against the
    latest claims extract: match, mismatch, missing or deleted on either side."""
    from changeloom.operators.reconcile import classify_pair
    from changeloom.sources.tables import read_latest_extract
    current = current_claims(spark, data_dir)
    extract = read_latest_extract(spark, data_dir, "claim_extracts")
    compared = ("member_id", "provider_npi", "service_date", "billed_amount", "paid_amount", "claim_status",
                "claim_type")
    out = classify_pair(current, extract, "claim_id", compared, target_label="cdc", source_label="extract")
    return out.select("claim_id", "status")

