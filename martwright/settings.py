"""Business settings shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

# Source timestamps are UTC; reports use this local time zone, which has no daylight saving.
LOCAL_ZONE = "+05:30"

# Jobs never read the system clock. They take the extract date and, where needed, the previous run
# date as arguments, with these defaults.
DEFAULT_AS_OF = date(2021, 2, 1)
DEFAULT_PREVIOUS_RUN = date(2020, 10, 1)

# A refresh recomputes orders within this lookback window and leaves older ones unchanged.
REFRESH_WINDOW = timedelta(days=180)


@dataclass(frozen=True)
class MartSettings:
    """Configurable business rules for the marts."""

    # A UTC offset or a time zone name such as 'Europe/Berlin'.
    zone: str = LOCAL_ZONE
    # Name substrings that identify the marketplace operator's own accounts and test accounts.
    parent_company_mark: str = "HOUSE PARENT"
    house_brand_mark: str = "Housebrand"
    test_account_mark: str = "Test-Org"
    # Buyer-cancelled orders above this amount are treated as fake.
    cancelled_limit_paise: int = 100_000_000
    # Orders above this amount, including tax, are bulk orders.
    bulk_limit_paise: int = 20_000_000


DEFAULT_SETTINGS = MartSettings()
