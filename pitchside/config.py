"""Domain constants shared by the jobs.

Values that define results are stated here once, in natural order.
"""

# English three-letter month abbreviations, January to December, as written by the injury site.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Season labels the cleaning lookup knows: 'yy/yy' from 02/03 to 22/23, mapped to '20yy/yy'.
FIRST_SEASON_START = 2
LAST_SEASON_START = 22


def season_labels():
    """The short season labels of the lookup, '02/03' .. '22/23', and their full forms."""
    out = []
    for y in range(FIRST_SEASON_START, LAST_SEASON_START + 1):
        short = f"{y:02d}/{y + 1:02d}"
        out.append((short, "20" + short))
    return out


# Header names the scraper assigns to an injury table: ten profile names, then the table's own.
PROFILE_HEADERS = (
    "Transfermarkt_ID", "Player", "DOB", "Height", "Nationality", "International_Caps",
    "International_Goals", "Current_Club", "Shirt_Number", "Season",
)
DEFAULT_HEADERS = PROFILE_HEADERS + ("Injury", "From", "Until", "Days", "Games missed")

# The fifteen text fields of a raw injury row, in landing order.
RAW_FIELDS = (
    "transfermarkt_id", "player", "dob", "height", "nationality", "int_caps", "int_goals",
    "current_club", "shirt_number", "season", "injury", "date_from", "date_until", "days",
    "games_missed",
)
PROFILE_FIELDS = RAW_FIELDS[:9]
INJURY_FIELDS = RAW_FIELDS[9:]

# The 28 gameweek measures, in feed order.
MEASURES = (
    "total_points", "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded",
    "own_goals", "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves",
    "bonus", "bps", "influence", "creativity", "threat", "ict_index", "starts", "expected_goals",
    "expected_assists", "expected_goal_involvements", "expected_goals_conceded", "value",
    "transfers_balance", "selected", "transfers_in", "transfers_out",
)

# Biography columns of a cleaned injury row (the first twelve clean columns).
BIO_COLUMNS = (
    "first_name", "second_name", "current_club", "dob_day", "dob_mon", "dob_year", "dob", "age",
    "height", "nationality", "int_caps", "int_goals",
)
# Injury columns of a cleaned injury row (the last twelve clean columns).
INJURY_COLUMNS = (
    "season", "injury", "date_from_day", "date_from_mon", "date_from_year", "date_from",
    "date_until_day", "date_until_mon", "date_until_year", "date_until", "days_injured",
    "games_missed",
)

# Placeholder code the fantasy feed gives players still awaiting their own code.
PLACEHOLDER_CODE = 99

# Days in an average Gregorian year, used to turn day counts into ages.
DAYS_PER_YEAR = 365.2425

# Longest text a landing column holds.
MAX_TEXT = 255
