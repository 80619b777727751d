"""Reference data and domain constants for the housing datasets."""

from datetime import date

# Snapshot date of the bulk exports and the earliest date they cover.
EXPORT_DATE = date(2025, 8, 1)
EXPORT_FIRST_DAY = date(2021, 8, 1)

HOUSING_AGENCY = "HPD"
UNKNOWN = "Unknown"
HEAT_CATEGORY = "HEAT_ISSUE"
OTHER_CATEGORY = "OTHER"

# Maps each complaint category to its complaint types, as spelled in the source system.
CATEGORY_TYPES = {
    "HEAT_ISSUE": ("heat/hot water", "heating"),
    "WATER_LEAK": ("water leak", "water drainage"),
    "PLUMBING_ISSUE": (
        "plumbing",
        "general construction/plumbing",
        "boilers",
        "boiler",
    ),
    "BUILDING_CONDITION": (
        "building condition",
        "structural",
        "unstable building",
        "building/use",
    ),
    "ELECTRICAL_ISSUE": ("electric", "electrical", "no power"),
    "MOLD": ("mold",),
    "ELEVATOR": ("elevator",),
    "PAINT_PLASTER": ("paint - plaster", "paint/plaster"),
    "DOOR_WINDOW": ("door/window",),
    "SAFETY": (
        "safety",
        "construction safety enforcement",
        "facade insp safety pgm",
        "best/site safety",
        "scaffold safety",
    ),
    "CONSTRUCTION": ("construction", "general construction", "interior demo"),
    "MISC": (
        "miscellaneous categories",
        "quality of life",
        "lost property",
        "maintenance or facility",
        "forms",
        "outside building",
        "dob posted notice or order",
        "traffic signal condition",
        "borough office",
        "building marshal's office",
        "building marshals office",
    ),
    "INVESTIGATION": (
        "dept of investigations",
        "investigations and discipline (iad)",
        "forensic engineering",
        "executive inspections",
        "special projects inspection team (spit)",
        "special enforcement",
        "special operations",
        "ahv inspection unit",
        "special natural area district (snad)",
        "sustainability enforcement",
    ),
    "APPLIANCE": ("appliance",),
    "FLOORING_STAIRS": ("flooring/stairs",),
    "UNSANITARY_CONDITION": ("unsanitary condition",),
    "EVICTION_LITERATURE": ("hpd literature request",),
}
CATEGORIES = (*CATEGORY_TYPES, OTHER_CATEGORY)

# Maps borough abbreviations to full names.
BOROUGH_CODES = {
    "BK": "BROOKLYN",
    "BKLYN": "BROOKLYN",
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}
BOROUGHS = tuple(sorted(set(BOROUGH_CODES.values())))

# Maps land-use codes in the tax lot dataset to their official labels.
LAND_USES = {
    "1": "One & Two Family Buildings",
    "2": "Multi-Family Walk-Up Buildings",
    "3": "Multi-Family Elevator Buildings",
    "4": "Mixed Residential & Commercial Buildings",
    "5": "Commercial & Office Buildings",
    "6": "Industrial & Manufacturing",
    "7": "Transportation & Utility",
    "8": "Public Facilities & Institutions",
    "9": "Open Space & Outdoor Recreation",
    "10": "Parking Facilities",
    "11": "Vacant Land",
}

# Dashboard labels for complaints with (1) and without (0) a matching inspection.
VALIDATION_LABELS = {1: "Legal Violation", 0: "Non-Legal Violation"}

# Housing agency problem types classified as emergencies.
EMERGENCY_TYPES = ("EMERGENCY", "IMMEDIATE EMERGENCY")

# Coordinates outside this bounding box and construction years below this minimum are data entry errors.
LATITUDE_RANGE = (40.0, 42.0)
LONGITUDE_RANGE = (-75.0, -73.0)
EARLIEST_YEAR_BUILT = 1600
