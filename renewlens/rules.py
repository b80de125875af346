"""Business labels and thresholds. Label matching is exact and case-sensitive."""

from datetime import date

# Renewal outcomes. The source system records only the first two.
WON = "Won"
LOST = "Lost"
PENDING = "Pending"

# Account types in the ownership hierarchy.
PARENT = "Parent"
SUBSIDIARY = "Subsidiary"

# Annual fee in GBP that a parent pays per subsidiary.
SUBSIDIARY_FEE = 100

# Statuses and status categories referenced by rules and reports.
DUPLICATE_ENTRY = "Duplicate Entry"
NOT_VALUE_FOR_MONEY = "Not Value for Money"
NON_RESPONSIVE = "Non Responsive"
COMPETITOR_ACCREDITATION = "Competitor Accreditation"
PRICE_OBJECTIONS = "Price Objections / Low Derived Value"
CIRCUMSTANTIAL = "Circumstantial"
STILL_DECIDING = "Still in Decision Process"
UNRESPONSIVE = "Unresponsive"
RENEWED = "Renewed"

# The statuses in each churn category. Any other status is categorised as RENEWED.
STATUS_CATEGORIES = {
    PRICE_OBJECTIONS: (
        "Not Affordable",
        NOT_VALUE_FOR_MONEY,
        "Price Increase",
        "Insufficient Contract Value",
    ),
    "Customer Service Issues": ("Poor Customer Service",),
    "Audit Not Passed": ("Can't Pass Audit",),
    "Loss to Competitor": (COMPETITOR_ACCREDITATION,),
    CIRCUMSTANTIAL: (
        "Do Not Work for Client",
        "Outside UK",
        "No Longer Trading",
        "Supply Only",
        "Lost Anchor Client",
        "Anchor client close down",
    ),
    STILL_DECIDING: (
        "Need time to consider",
        "Need time to consider - 30 days",
        "Need time to consider - 60 days",
        "Need time to consider - 90 days",
        "Intention to Proceed",
        "Contact Made Deciding",
        "Attempted Contact",
    ),
    UNRESPONSIVE: (NON_RESPONSIVE, "Refused to Discuss"),
    "Payment Issues": ("Promised to Pay - Fees not Received",),
    "Unknown": ("Unable to Confirm Reason for Cancellation", "Existing scheme member"),
}

# Statuses of customers who may still renew, regardless of the recorded outcome.
PENDING_STATUSES = (
    *STATUS_CATEGORIES[STILL_DECIDING],
    NON_RESPONSIVE,
    "Promised to Pay - Fees not Received",
    "Existing scheme member",
)

# Corrections for known data entry errors.
STAGE_CORRECTIONS = {"vetting": "Vetting"}
BAND_CORRECTIONS = {"Bond B": "Band B"}
RENEWAL_DATE_CORRECTIONS = {"29/10.2020": "10/29/2020"}

# Priority order for deduplicating a customer's account records, highest first.
STAGE_PREFERENCE = (
    "Published",
    "Vetting",
    "Renewal Process",
    "Membership Only",
    "Suspended",
)
MEMBERSHIP_PREFERENCE = ("Accredited", "Member Only")

# Sentinel for null dates when ranking account records by recency.
MISSING_ACTIVITY_DATE = date(1900, 1, 1)

# The ranges below are inclusive; None means unbounded.

# Employee count range per price band, smallest band first.
EMPLOYEE_BANDS = {
    "Band A": (1, 1),
    "Band B": (2, 4),
    "Band C1": (5, 9),
    "Band C2": (10, 15),
    "Band D": (16, 30),
    "Band E": (31, 50),
    "Band F": (51, 250),
    "Band G": (251, None),
}

# Products have a single Band C, but the price list has C1 and C2. These employee counts map to C2.
UNSPLIT_BAND = "Band C"
SPLIT_BAND_EMPLOYEES = {"Band C2": (11, 15)}
SPLIT_BAND_DEFAULT = "Band C1"

# Hiring client count range per tier. The "Signle" typo is kept to match existing reports.
CLIENT_TIERS = {"Signle Client": (1, 1), "Few Clients": (2, 4)}
CLIENT_TIER_DEFAULT = "Many Clients"

# Renewal date range per 2020 trading period.
PERIODS = {
    "Pre-COVID (Jan-Mar)": (None, date(2020, 3, 22)),
    "Lockdown 1 (Mar-Jun)": (date(2020, 3, 23), date(2020, 6, 30)),
    "Summer/Autumn (Jul-Oct)": (date(2020, 7, 1), date(2020, 10, 31)),
}
PERIOD_DEFAULT = "Lockdown 2 (Nov-Dec)"
