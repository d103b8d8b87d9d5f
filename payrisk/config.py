"""Vocabularies, thresholds and policies of the payment-risk domain.

The values are data: every operator takes them as arguments with these
defaults, so another deployment can swap the vocabulary without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Accepted values per coded field, after trimming and case folding.
CHANNELS = ("web", "app", "pos")
TRANSACTION_TYPES = ("pago", "reversa", "retiro")
TRANSACTION_STATUSES = ("aprobado", "rechazado", "pendiente")
CURRENCIES = ("PEN", "USD", "COP", "MXN", "CLP", "ARS")
COUNTRIES = ("PE", "CO", "MX", "CL", "AR")
MERCHANT_STATUSES = ("activo", "inactivo", "suspendido")
RISK_LEVELS = ("bajo", "medio", "alto")
USER_SEGMENTS = ("premium", "estandar", "nuevo")
CATEGORIES = (
    "retail", "restaurante", "farmacia", "supermercado", "tecnologia",
    "transporte", "educacion", "salud", "entretenimiento", "moda",
)

# Transaction type and status codes that the risk measures count.
PAYMENT, REVERSAL, WITHDRAWAL = "pago", "reversa", "retiro"
APPROVED, REJECTED, PENDING = "aprobado", "rechazado", "pendiente"

# Identifier shapes; each must match the whole value.
TRANSACTION_ID_PATTERN = r"^TXN-[0-9]{8}-[0-9]{5}\z"
USER_ID_PATTERN = r"^USR-[0-9]{6}\z"
MERCHANT_ID_PATTERN = r"^MCH-[0-9]{5}\z"
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"^\+[0-9]{8,15}\z"

# Date layouts tried in order for every business date.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd")

# Risk bands: (label, lower bound) from the highest band down; below all is "bajo".
HIGH_BAND, MEDIUM_BAND, LOW_BAND = "alto", "medio", "bajo"
BAND_HIGH_FROM = "0.70"
BAND_MEDIUM_FROM = "0.40"

# Channel descriptions of the channel dimension; anything else is unknown.
CHANNEL_DESCRIPTIONS = (("web", "Canal Web"), ("app", "Aplicacion movil"), ("pos", "POS fisico"))
UNKNOWN_CHANNEL_DESCRIPTION = "Canal desconocido"
NO_CHANNEL = "sin_canal"

# Viewer groups and the mask shown to viewers outside engineering.
ENGINEERING, RISK, AUDIT = "ingenieria", "riesgo", "auditoria"
MASK = "***MASKED***"

# Names of the three feeds.
TRANSACTIONS, MERCHANTS, USERS = "transactions", "merchants", "users"
SOURCE_NAMES = (TRANSACTIONS, MERCHANTS, USERS)


@dataclass(frozen=True)
class AnomalyThresholds:
    """Rules that make a merchant-channel-day KPI row an anomaly candidate."""

    reversal_rate: float = 0.30
    risk_score: float = 0.70
    avg_amount: float = 1000.0
    rejected_rate: float = 0.20


@dataclass(frozen=True)
class RowPolicy:
    """Which user rows a set of viewer groups may read.

    ``full_access`` groups see every row; ``country_access`` groups see rows of
    ``countries``; anyone else sees nothing.
    """

    full_access: tuple[str, ...] = (ENGINEERING,)
    country_access: tuple[str, ...] = (RISK,)
    countries: tuple[str, ...] = COUNTRIES


# The older, permissive policy: any of the three known groups sees every row.
LEGACY_ROW_POLICY = RowPolicy(full_access=(ENGINEERING, RISK, AUDIT), country_access=(), countries=())


@dataclass(frozen=True)
class LayerPatterns:
    """SQL LIKE patterns that assign a flow name to a pipeline layer, first match wins."""

    layers: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = field(default_factory=lambda: (
        ("Bronze", ("%bronze.transactions", "%bronze.merchants", "%bronze.users"),
         ("transactions", "merchants", "users")),
        ("Silver", ("%silver_transactions", "%silver_merchants", "%silver_users", "%quarantine%"), ()),
        ("Gold", ("%gold_%",), ()),
    ))
    fallback: str = "Other"
