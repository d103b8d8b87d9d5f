"""Named validation rules and their rejection reasons.

One ordered rule list per entity drives three things, so they cannot drift
apart: the silver filter (a row passes when every rule holds; a NULL outcome
fails), the quarantine reason (the first failing rule, its NULL reason before
its invalid reason) and the per-rule pass/fail counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk import config as cfg


@dataclass(frozen=True)
class Rule:
    """One check on one field.

    kind is one of: ``pattern`` (whole-value regex), ``listed`` (vocabulary),
    ``optional_listed`` (NULL or vocabulary), ``present`` (not NULL),
    ``positive`` (not NULL and > 0) or ``reversal_reference`` (a reversal
    carries a reference id).
    """

    name: str
    field: str
    kind: str
    arg: object = None
    null_reason: str | None = None
    invalid_reason: str | None = None

    def passes(self) -> Column:
        """True when the row satisfies the rule; never NULL."""
        c = F.col(self.field)
        if self.kind == "pattern":
            p = c.rlike(self.arg)
        elif self.kind == "listed":
            p = c.isin(*self.arg)
        elif self.kind == "optional_listed":
            p = c.isNull() | c.isin(*self.arg)
        elif self.kind == "present":
            p = c.isNotNull()
        elif self.kind == "positive":
            p = c > 0
        elif self.kind == "reversal_reference":
            p = F.when(F.col("transaction_type") == F.lit(cfg.REVERSAL), c.isNotNull()).otherwise(F.lit(True))
        else:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        return F.coalesce(p, F.lit(False))

    def reason(self) -> Column:
        """The rejection reason this rule gives the row, or NULL when it passes."""
        c = F.col(self.field)
        if self.kind in ("pattern", "listed"):
            ok = c.rlike(self.arg) if self.kind == "pattern" else c.isin(*self.arg)
            return F.when(c.isNull(), F.lit(self.null_reason)).when(~ok, F.lit(self.invalid_reason))
        if self.kind == "optional_listed":
            return F.when(c.isNotNull() & ~c.isin(*self.arg), F.lit(self.invalid_reason))
        if self.kind == "present":
            return F.when(c.isNull(), F.lit(self.null_reason))
        if self.kind == "positive":
            return F.when(c.isNull(), F.lit(self.null_reason)).when(c <= 0, F.lit(self.invalid_reason))
        if self.kind == "reversal_reference":
            return F.when((F.col("transaction_type") == F.lit(cfg.REVERSAL)) & c.isNull(), F.lit(self.null_reason))
        raise ValueError(f"unknown rule kind {self.kind!r}")


# The ten transaction rules, in reason precedence order.
TRANSACTION_RULES = (
    Rule("valid_transaction_id", "transaction_id", "pattern", cfg.TRANSACTION_ID_PATTERN,
         "transaction_id_null", "invalid_transaction_id"),
    Rule("valid_user_id", "user_id", "pattern", cfg.USER_ID_PATTERN, "user_id_null", "invalid_user_id"),
    Rule("valid_merchant_id", "merchant_id", "pattern", cfg.MERCHANT_ID_PATTERN,
         "merchant_id_null", "invalid_merchant_id"),
    Rule("valid_channel", "channel", "listed", cfg.CHANNELS, "channel_null", "invalid_channel"),
    Rule("valid_transaction_type", "transaction_type", "listed", cfg.TRANSACTION_TYPES,
         "transaction_type_null", "invalid_transaction_type"),
    Rule("valid_amount", "amount", "positive", None, "amount_null_or_invalid", "amount_not_positive"),
    Rule("valid_currency", "currency", "listed", cfg.CURRENCIES, "currency_null", "invalid_currency"),
    Rule("valid_transaction_date", "transaction_date", "present", None, "invalid_transaction_date"),
    Rule("valid_status", "status", "listed", cfg.TRANSACTION_STATUSES, "status_null", "invalid_status"),
    Rule("valid_reversal_reference", "reference_id", "reversal_reference", None, "reversal_without_reference_id"),
)

# The seven merchant rules, in reason precedence order.
MERCHANT_RULES = (
    Rule("valid_merchant_id", "merchant_id", "pattern", cfg.MERCHANT_ID_PATTERN,
         "merchant_id_null", "invalid_merchant_id"),
    Rule("valid_merchant_name", "merchant_name", "present", None, "merchant_name_null"),
    Rule("valid_category", "category", "listed", cfg.CATEGORIES, "category_null", "invalid_category"),
    Rule("valid_country", "country", "listed", cfg.COUNTRIES, "country_null", "invalid_country"),
    Rule("valid_affiliation_date", "affiliation_date", "present", None, "invalid_affiliation_date"),
    Rule("valid_merchant_status", "status", "listed", cfg.MERCHANT_STATUSES, "status_null", "invalid_status"),
    Rule("valid_risk_level", "risk_level", "optional_listed", cfg.RISK_LEVELS, None, "invalid_risk_level"),
)

# The eight user rules, in reason precedence order.
USER_RULES = (
    Rule("valid_user_id", "user_id", "pattern", cfg.USER_ID_PATTERN, "user_id_null", "invalid_user_id"),
    Rule("valid_full_name", "full_name", "present", None, "full_name_null"),
    Rule("valid_document_id", "document_id", "present", None, "document_id_null"),
    Rule("valid_email", "email", "pattern", cfg.EMAIL_PATTERN, "email_null", "invalid_email"),
    Rule("valid_phone", "phone", "pattern", cfg.PHONE_PATTERN, "phone_null", "invalid_phone"),
    Rule("valid_country", "country", "listed", cfg.COUNTRIES, "country_null", "invalid_country"),
    Rule("valid_segment", "segment", "optional_listed", cfg.USER_SEGMENTS, None, "invalid_segment"),
    Rule("valid_registration_date", "registration_date", "present", None, "invalid_registration_date"),
)

RULES = {cfg.TRANSACTIONS: TRANSACTION_RULES, cfg.MERCHANTS: MERCHANT_RULES, cfg.USERS: USER_RULES}
SILVER_DATASETS = {cfg.TRANSACTIONS: "silver_transactions", cfg.MERCHANTS: "silver_merchants",
                   cfg.USERS: "silver_users"}


def passes_all(rules: tuple[Rule, ...]) -> Column:
    """True when every rule holds."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def first_reason(rules: tuple[Rule, ...]) -> Column:
    """The first failing rule's reason, in list order, or NULL when all pass."""
    return F.coalesce(*[r.reason() for r in rules])
