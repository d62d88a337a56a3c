"""Table specifications: the captured source tables, their keys and the typed
columns read out of their change payloads.

A spec drives every generic operator, so claims, members and providers share
one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str                       # source table name, e.g. "claims"
    key: str                        # primary-key payload field
    typed: tuple = ()               # (column, kind) read into the current-state table
    max_lengths: tuple = ()         # (column, limit) from the source DDL
    not_null: tuple = ()            # required non-key columns
    defaults: tuple = ()            # (column, literal) source column defaults
    schema: str = "public"
    topic_prefix: str = "cdc"
    extra: dict = field(default_factory=dict)

    @property
    def topic(self) -> str:
        return f"{self.topic_prefix}.{self.schema}.{self.name}"


# Claim attributes in source-table order, with their kinds.
CLAIM_COLUMNS = (
    ("claim_id", "text"), ("member_id", "text"), ("provider_npi", "text"),
    ("service_date", "date"), ("discharge_date", "date"), ("diagnosis_code", "text"),
    ("procedure_code", "text"), ("billed_amount", "money"), ("allowed_amount", "money"),
    ("paid_amount", "money"), ("claim_status", "text"), ("claim_type", "text"),
    ("plan_id", "text"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
)

# The 12 claim attributes the conformed table carries besides its key.
CONFORMED_ATTRIBUTES = tuple(c for c, _ in CLAIM_COLUMNS[1:13])

CLAIMS = TableSpec(
    name="claims",
    key="claim_id",
    typed=(("member_id", "text"), ("provider_npi", "text"), ("service_date", "date"),
           ("billed_amount", "money"), ("paid_amount", "money"), ("claim_status", "text"),
           ("claim_type", "text")),
    # Source DDL length limits (VARCHAR(n)) for claims.
    max_lengths=(("claim_id", 50), ("member_id", 50), ("provider_npi", 20), ("diagnosis_code", 20),
                 ("procedure_code", 20), ("claim_status", 20), ("claim_type", 20), ("plan_id", 50)),
    not_null=("member_id",),
    # Source DDL defaults for claims.
    defaults=(("claim_status", "PENDING"),),
)

MEMBERS = TableSpec(
    name="members",
    key="member_id",
    typed=(("first_name", "text"), ("last_name", "text"), ("dob", "date"), ("gender", "text"),
           ("state", "text"), ("plan_id", "text"), ("effective_date", "date")),
    # Source DDL length limits (VARCHAR(n)) for members.
    max_lengths=(("member_id", 50), ("first_name", 100), ("last_name", 100), ("gender", 10),
                 ("state", 5), ("plan_id", 50)),
)

PROVIDERS = TableSpec(
    name="providers",
    key="provider_npi",
    typed=(("provider_name", "text"), ("specialty", "text"), ("network_flag", "text"),
           ("state", "text")),
    # Source DDL length limits (VARCHAR(n)) for providers.
    max_lengths=(("provider_npi", 20), ("provider_name", 200), ("specialty", 100),
                 ("network_flag", 5), ("state", 5)),
    # Source DDL defaults for providers.
    defaults=(("network_flag", "IN"),),
)

CAPTURED = (CLAIMS, MEMBERS, PROVIDERS)
BY_TOPIC = {spec.topic: spec for spec in CAPTURED}
BY_NAME = {spec.name: spec for spec in CAPTURED}


def source_columns(spec: TableSpec) -> tuple:
    """All columns of a source table in its own order, with their kinds."""
    if spec is CLAIMS:
        return CLAIM_COLUMNS
    return ((spec.key, "text"), *spec.typed, *CLAIM_COLUMNS[-2:])
