"""Fixed labels and calendar constants shared by the jobs.

These values are part of the data contract of the published tables: the
Spanish shift, season, weekday and month names that downstream reports and
models group and filter on.
"""

# Shift names for the hour ranges [0, 8), [8, 16) and [16, 24).
SHIFT_EARLY = "Madrugada"
SHIFT_DAY = "Día"
SHIFT_EVENING = "Noche"
# Time order of the shifts within a day.
SHIFTS_CHRONOLOGICAL = [SHIFT_EARLY, SHIFT_DAY, SHIFT_EVENING]
# Hours at which each shift is placed on a time axis (evening at 00:00 of its own date).
SHIFT_ANCHOR_HOURS = {SHIFT_EARLY: 8, SHIFT_DAY: 16, SHIFT_EVENING: 0}

# Season names and the month-day (MMDD) on which each one starts.
SEASON_STARTS = [
    (320, "Primavera"),
    (621, "Verano"),
    (923, "Otoño"),
    (1221, "Invierno"),
]
SEASON_WINTER = "Invierno"

# Weekday names as the export writes them, Monday first.
WEEKDAY_NAMES = ["LUNES", "MARTES", "MIÉRCOLES", "JUEVES", "VIERNES", "SÁBADO", "DOMINGO"]
# Dummy column for each weekday name, in the same order.
WEEKDAY_DUMMY_COLUMNS = [
    "dow_lunes",
    "dow_martes",
    "dow_miercoles",
    "dow_jueves",
    "dow_viernes",
    "dow_sabado",
    "dow_domingo",
]

# Month names, January first.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]

# Text of the binary fields and the flag value each one maps to.
SEX_CODES = {"Hombre": 1, "Mujer": 0}
ORIGIN_CODES = {"Urbano": 1, "Rural": 0}

# Tokens that a CSV export uses for a missing value.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Valid ages in whole years, and the period the cleaning drops.
AGE_MIN = 0
AGE_MAX = 117
EXCLUDED_PERIOD = ("2021-01-01", "2021-04-30")
