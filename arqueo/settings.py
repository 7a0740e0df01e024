"""Business settings, with the bank's defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from types import MappingProxyType

# Accounts below this number come from the legacy files; the others were opened online.
FIRST_ONLINE_ACCOUNT = 100_000

# Annual interest rate, in percent, by account type.
ANNUAL_RATES: Mapping[str, Decimal] = MappingProxyType(
    {"ahorro": Decimal("2.5"), "prestamo": Decimal("12"), "hipoteca": Decimal("8")}
)


@dataclass(frozen=True)
class ErrorCaps:
    """Maximum number of bad records allowed per input. Limits are inclusive; ``None`` disables a limit."""

    invalid_rows: int | None = 1000
    malformed_lines: int | None = 50


@dataclass(frozen=True)
class MigrationSettings:
    """Settings for the legacy-file jobs. Retries use exponential backoff, doubling the delay each time."""

    caps: ErrorCaps = ErrorCaps()
    annual_rates: Mapping[str, Decimal] = field(default_factory=lambda: ANNUAL_RATES)
    relaunches: int = 2
    relaunch_wait_seconds: float = 2.0


@dataclass(frozen=True)
class CashLimits:
    """Limits for a single ATM withdrawal, in pesos."""

    minimum: int = 1000
    maximum: int = 200_000
    denomination: int = 1000


@dataclass(frozen=True)
class LedgerSettings:
    """Ledger settings. By default, ATM withdrawals are allowed from blocked and closed accounts."""

    cash: CashLimits = CashLimits()
    alert_threshold: int = 1_000_000
    withdrawals_need_active_account: bool = False
