"""CRM entity schemas: the fields loaded into the warehouse and how nested values are flattened."""

from __future__ import annotations

from dataclasses import dataclass

from quayside.schemas.columns import Columns, parse_schema

REGIONS = ("US", "CANADA")
HIST = "HIST"
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"

# Ids are not unique across regions and slices, so both are part of a stored record's composite key.
FEED_KEY = ("region", "slice")
RECORD_KEY = (*FEED_KEY, "id")


@dataclass(frozen=True)
class Entity:
    """Schema and flattening rules for a CRM record type.

    Attributes:
        manifest: the fields to load, in load order.
        links: foreign key fields that arrive either as an id or as an object with the id under ``value``.
        json_fields: fields stored as JSON strings; a missing value is SQL null.
        encoded_fields: fields stored as JSON strings; a missing value is the string ``null``.
    """

    name: str
    manifest: Columns
    links: tuple[str, ...] = ()
    json_fields: tuple[str, ...] = ()
    encoded_fields: tuple[str, ...] = ()


# The four manifests list the API's field names in warehouse column order.
DEALS = Entity(
    "DEALS",
    parse_schema("""
        id bigint, label string, title string, value decimal(18,4), active boolean, org_id bigint,
        status string, deleted boolean, user_id bigint, add_time timestamp_ntz, cc_email string,
        currency string, org_name string, stage_id bigint, won_time timestamp_ntz,
        lost_time timestamp_ntz, person_id bigint, close_time timestamp_ntz, org_hidden boolean,
        owner_name string, visible_to bigint, files_count bigint, lost_reason string,
        notes_count bigint, person_name string, pipeline_id bigint, probability decimal(18,4),
        rotten_time timestamp_ntz, update_time timestamp_ntz, person_hidden boolean,
        first_won_time timestamp_ntz, products_count bigint, stage_order_nr bigint,
        weighted_value decimal(18,4), creator_user_id bigint, followers_count bigint,
        formatted_value string, activities_count bigint, last_activity_id bigint,
        next_activity_id bigint, stage_change_time timestamp_ntz, last_activity_date date,
        next_activity_date date, next_activity_note string, next_activity_time string,
        next_activity_type string, participants_count bigint, expected_close_date date,
        email_messages_count bigint, done_activities_count bigint, next_activity_subject string,
        next_activity_duration string, last_incoming_mail_time timestamp_ntz,
        last_outgoing_mail_time timestamp_ntz, undone_activities_count bigint,
        weighted_value_currency string, formatted_weighted_value string
    """),
    links=("creator_user_id", "user_id", "person_id", "org_id"),
)

ORGANIZATIONS = Entity(
    "ORGANIZATIONS",
    parse_schema("""
        id bigint, name string, label string, address string, add_time timestamp_ntz, cc_email string,
        owner_id string, company_id bigint, first_char string, owner_name string, picture_id string,
        visible_to bigint, active_flag boolean, category_id bigint, delete_time timestamp_ntz,
        files_count bigint, notes_count bigint, update_time timestamp_ntz, country_code string,
        people_count bigint, address_route string, address_country string, followers_count bigint,
        won_deals_count bigint, activities_count bigint, address_locality string,
        last_activity_id bigint, lost_deals_count bigint, next_activity_id bigint,
        open_deals_count bigint, address_subpremise string, closed_deals_count bigint,
        last_activity_date date, next_activity_date date, next_activity_time string,
        address_postal_code string, address_sublocality string, email_messages_count bigint,
        address_street_number string, done_activities_count bigint, related_won_deals_count bigint,
        undone_activities_count bigint, related_lost_deals_count bigint,
        related_open_deals_count bigint, address_formatted_address string,
        address_admin_area_level_1 string, address_admin_area_level_2 string,
        related_closed_deals_count bigint
    """),
    json_fields=("picture_id",),
    encoded_fields=("owner_id",),
)

PERSONS = Entity(
    "PERSONS",
    parse_schema("""
        id bigint, name string, email string, label string, phone string, org_id bigint,
        add_time timestamp_ntz, cc_email string, org_name string, owner_id bigint, last_name string,
        company_id bigint, first_char string, first_name string, owner_name string, picture_id string,
        visible_to bigint, active_flag boolean, delete_time timestamp_ntz, files_count bigint,
        notes_count bigint, update_time timestamp_ntz, followers_count bigint, picture_128_url string,
        won_deals_count bigint, activities_count bigint, last_activity_id bigint,
        lost_deals_count bigint, next_activity_id bigint, open_deals_count bigint,
        closed_deals_count bigint, last_activity_date date, next_activity_date date,
        next_activity_time string, email_messages_count bigint, done_activities_count bigint,
        last_incoming_mail_time timestamp_ntz, last_outgoing_mail_time timestamp_ntz,
        related_won_deals_count bigint, undone_activities_count bigint,
        related_lost_deals_count bigint, related_open_deals_count bigint,
        related_closed_deals_count bigint, participant_open_deals_count bigint,
        participant_closed_deals_count bigint
    """),
    links=("org_id", "owner_id"),
    json_fields=("email", "phone", "picture_id"),
    encoded_fields=("next_activity_time",),
)

PRODUCTS = Entity(
    "PRODUCTS",
    parse_schema("""
        id bigint, tax decimal(18,4), code string, name string, unit string, prices string,
        add_time timestamp_ntz, category bigint, owner_id bigint, first_char string, owner_name string,
        selectable boolean, visible_to bigint, active_flag boolean, description string,
        files_count bigint, update_time timestamp_ntz
    """),
    links=("owner_id",),
    encoded_fields=("prices",),
)

ENTITIES = {entity.name: entity for entity in (DEALS, ORGANIZATIONS, PERSONS, PRODUCTS)}

# Key and version columns common to all entities.
IDENTITY = parse_schema("id bigint, update_time timestamp_ntz")

PAGES = parse_schema("""
    page_id bigint, pull_id bigint, entity string, region string, slice string, status_filter string,
    start_offset bigint, fetched_at timestamp_ntz, body string
""")

FEED_SWITCHES = parse_schema("""
    switch_no bigint, disabled int, entity string, region_code int, us_setting string,
    canada_setting string
""")

LOADED_DEALS = (
    parse_schema(
        "load_row_id bigint, region string, slice string, loaded_at timestamp_ntz"
    )
    | DEALS.manifest
)

TYPED_PERSONS = (
    parse_schema("staged_row_id bigint, region string, slice string") | PERSONS.manifest
)
STAGED_PERSONS = TYPED_PERSONS | dict.fromkeys(PERSONS.manifest, "string")
