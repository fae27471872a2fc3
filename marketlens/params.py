"""Default run parameters.

Jobs never read the clock: the reporting date and the sweep time are arguments.
These defaults close the books on the last day of 2025, with the evening sweep
at 21:00; a scheduler passes its own values.
"""

from datetime import date, datetime

AS_OF = date(2025, 12, 31)
NOW = datetime(2025, 12, 31, 21, 0, 0)

# Platform commission, percent of an invoice's grand total.
PLATFORM_RATE = 2

# Service level for support tickets, in hours.
TICKET_SLA_HOURS = 48

# Currency used for listings without one and for compact money labels.
DEFAULT_CURRENCY = "PKR"
