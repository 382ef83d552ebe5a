"""The 56 fields of a register listing, in raw CSV column order."""

IDENTIFIERS = (
    "facility_code",
    "state_unique_id",
    "registration_no",
    "facility_name",
    "alternate_name",
    "start_date",
    "ownership",
    "ownership_type",
    "facility_level",
    "facility_level_option",
    "days_of_operation",
    "hours_of_operation",
)
AREA = ("state", "lga", "ward")
ADDRESSES = ("physical_location", "postal_address")
COORDINATES = ("longitude", "latitude")
CONTACTS = ("phone_number", "alternate_number", "email_address", "website")
STATUSES = ("operation_status", "registration_status", "license_status")
PATIENT_SERVICES = ("out_patient_services", "in_patient_services")

# Maps each specialized service list column to the service type stored in the warehouse.
# Reports filter on these labels, so the misspelling "Obsterics" must be preserved.
SERVICE_TYPES = {
    "medical_services": "Medical",
    "surgical_services": "Surgical",
    "og_services": "Obsterics and Gynecology",
    "pediatrics_services": "Pediatrics",
    "dental_services": "Dental",
    "sc_services": "Specific Clinical",
}
SERVICE_LISTS = tuple(SERVICE_TYPES)

BEDS = "total_number_of_beds"
AMENITIES = (
    "onsite_laboratory",
    "onsite_imaging",
    "onsite_pharmacy",
    "mortuary_services",
    "ambulance_services",
)
DOCTORS = "number_of_doctors"
STAFF = (
    DOCTORS,
    "number_of_pharmacists",
    "number_of_pt",
    "number_of_dentists",
    "number_of_dt",
    "number_of_nurses",
    "number_of_midwifes",
    "number_of_nm",
    "number_of_lt",
    "number_of_ls",
    "number_of_himo",
    "number_of_cho",
    "number_of_chew",
    "number_of_jchew",
    "number_of_eho",
    "number_of_ha",
)

FIELDS = (
    *IDENTIFIERS,
    *AREA,
    *ADDRESSES,
    *COORDINATES,
    *CONTACTS,
    *STATUSES,
    *PATIENT_SERVICES,
    *SERVICE_LISTS,
    BEDS,
    *AMENITIES,
    *STAFF,
)
COUNT_FIELDS = (BEDS, *STAFF)
COMMON_SERVICES = (*PATIENT_SERVICES, *AMENITIES)
LIST_FIELDS = ("days_of_operation", *SERVICE_LISTS)
INTEGER_FIELDS = ("state_unique_id", *COUNT_FIELDS)

CLEAN_TYPES = {
    **dict.fromkeys(FIELDS, "string"),
    **dict.fromkeys(INTEGER_FIELDS, "int"),
    **dict.fromkeys(COORDINATES, "double"),
    "start_date": "timestamp_ntz",
}

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
LEVELS = ("Primary", "Secondary", "Tertiary")
LISTINGS_PER_PAGE = 20
