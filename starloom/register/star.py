"""The register's star schema: one fact table of bed and staff counts, and six dimensions.

The fact grain is one row per listing, operating day and specialized service, with the listing's
counts repeated on each row. Drop the day and service keys and deduplicate before summing counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.operators.joins import fits_broadcast, lookup_join_all
from starloom.operators.star import Dimension, StarSchema
from starloom.register import fields
from starloom.register.records import MULTI_VALUED_FIELDS
from starloom.storage.scratch import Measured, measure

Dimensions = Mapping[str, DataFrame | Measured]

INSTITUTIONS = Dimension(
    "dim_institutions",
    "institution_key",
    (
        "facility_code",
        "facility_name",
        "registration_no",
        "alternate_name",
        "start_date",
        "ownership",
        "ownership_type",
        "facility_level",
        "facility_level_option",
        "hours_of_operation",
        *fields.STATUSES,
    ),
)
LOCATIONS = Dimension(
    "dim_location",
    "loc_key",
    ("state", "state_unique_id", "lga", "ward", *fields.ADDRESSES, *fields.COORDINATES),
)
CONTACTS = Dimension("dim_contacts", "contacts_key", fields.CONTACTS)
OPERATING_DAYS = Dimension("dim_operational_day", "do_key", ("day",))
COMMON_SERVICES = Dimension("dim_common_services", "cs_key", fields.COMMON_SERVICES)
SPECIALIZED_SERVICES = Dimension(
    "dim_specialized_services",
    "ss_key",
    ("service_name",),
    attributes=("service_type",),
)

REGISTER_STAR = StarSchema(
    fact="fact_personnel",
    dimensions=(
        INSTITUTIONS,
        LOCATIONS,
        CONTACTS,
        OPERATING_DAYS,
        COMMON_SERVICES,
        SPECIALIZED_SERVICES,
    ),
    measures=fields.COUNT_FIELDS,
    lists=MULTI_VALUED_FIELDS,
)
FACT = REGISTER_STAR.fact
LISTING_DIMENSIONS = tuple(REGISTER_STAR.dimensions_of(None))

# Table names in the relational database.
DATABASE_NAMES = {
    "fact_personnel": "factPersonnel",
    "dim_institutions": "dimInstitutions",
    "dim_location": "dimLocation",
    "dim_contacts": "dimContacts",
    "dim_operational_day": "dimOperationalDay",
    "dim_common_services": "dimCommonServices",
    "dim_specialized_services": "dimSpecializedServices",
}


def get_declared_types(table: str) -> dict[str, str]:
    """Return the required columns of a star schema table, mapped to their data types."""
    if table == FACT:
        dimensions, columns = REGISTER_STAR.dimensions, REGISTER_STAR.measures
    else:
        dimensions = [dim for dim in REGISTER_STAR.dimensions if dim.table == table]
        columns = dimensions[0].columns + dimensions[0].attributes
    return {
        **{dimension.key: dimension.key_type for dimension in dimensions},
        **{name: fields.CLEAN_TYPES.get(name, "string") for name in columns},
    }


def with_attributes(
    fact: DataFrame, dimensions: Dimensions, columns: Sequence[str]
) -> DataFrame:
    """Add dimension columns to ``fact`` by foreign key, joining only the dimensions needed.

    Large dimensions cause the keys of ``fact`` to be read several times, so materialize it first.
    """
    lookups = {}
    for dimension in REGISTER_STAR.dimensions:
        requested = [
            name for name in columns if name in dimension.columns + dimension.attributes
        ]
        if requested:
            lookup = dimensions[dimension.table].select(dimension.key, *requested)
            # A projection may be small enough to broadcast even if the full dimension isn't.
            can_broadcast = isinstance(lookup, Measured) and fits_broadcast(lookup)
            lookups[dimension.key] = (
                lookup if can_broadcast else measure(_to_dataframe(lookup))
            )
    return lookup_join_all(fact, lookups, keys_from=fact)


def _to_dataframe(table: DataFrame | Measured) -> DataFrame:
    return table.frame if isinstance(table, Measured) else table
