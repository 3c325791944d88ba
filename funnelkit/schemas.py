"""Explicit schemas of the landed CRM reports and spreadsheets.

Reading with a declared schema (instead of inferring one) keeps the types
stable across files and lets Spark prune nested fields at the Parquet scan.
Times in the reports are text; they are parsed by the landing jobs.
"""

from pyspark.sql.types import StructType

ADDRESS = (
    "struct<street:string,number:string,additional:string,neighborhood:string,"
    "city:string,state:struct<name:string>,postcode:string>"
)
PERSON = "struct<name:string,group:struct<name:string>>"

LEADS = (
    "lead_id bigint, name string, email string, telephone string, message string, "
    "created_at string, store struct<name:string>, source struct<title:string>, "
    "status struct<label:string>, utm_source string, utm_medium string, utm_term string, "
    "utm_content string, utm_campaign string, search_term string, "
    "loaded_at timestamp_ntz, seq bigint"
)

APPOINTMENTS = (
    "appointment_id bigint, start_date string, end_date string, updated_at string, "
    "status struct<code:string,label:string>, "
    f"created_by {PERSON}, "
    f"oldest_parent struct<created_at:string,created_by:{PERSON}>, "
    "customer struct<id:bigint,name:string,email:string,address_line:string,"
    "taxvat_formatted:string,telephones:array<struct<number:string>>,source:struct<title:string>>, "
    "store struct<name:string>, procedure struct<name:string,group_label:string>, "
    "employee struct<name:string>, comments array<struct<comment:string>>, "
    "before_photo_url string, after_photo_url string, loaded_at timestamp_ntz, seq bigint"
)

GROSS_SALES = (
    "quote_id bigint, is_free boolean, is_reseller boolean, created_at string, "
    "customer_signed_at string, status string, status_label string, "
    "store struct<name:string>, created_by struct<name:string>, "
    "evaluations array<struct<employee:struct<name:string>>>, "
    "bill struct<chargable_total:bigint,items:array<struct<description:string,quantity:bigint,"
    "amount:double,discount_amount:double,discount_percentage:double,"
    "procedure:struct<group_label:string>>>>, "
    "customer struct<name:string,email:string,taxvat:string,taxvat_formatted:string,"
    "birthdate:string,source:struct<title:string>,occupation:struct<title:string>,"
    "telephones:array<struct<number:string>>>, "
    "loaded_at timestamp_ntz, seq bigint"
)

PENDING_QUOTES = (
    "quote_id bigint, created_at string, expiration_date string, status_label string, "
    "is_reseller boolean, subtotal double, discount_amount double, total double, "
    "comments string, store struct<name:string>, created_by struct<name:string>, "
    "procedures array<struct<name:string,group_label:string>>, "
    "customer struct<name:string,email:string,primary_telephone:string,taxvat_formatted:string,"
    f"address_line:string,address:{ADDRESS}>, "
    "loaded_at timestamp_ntz"
)

PAYMENTS = (
    "amount double, due_at string, paid_amount double, is_paid boolean, "
    "payment_method struct<name:string,display_amount_on_report:boolean>, "
    "bill struct<quote:struct<id:bigint,created_at:string,customer_signed_at:string,"
    "status_label:string,is_reseller:boolean,subtotal:double,discount_amount:double,"
    "comments:string,store:struct<name:string>,created_by:struct<name:string>,"
    "cancelled_by:struct<name:string>>,"
    "items:array<struct<description:string,procedure:struct<group_label:string>>>,"
    "customer:struct<name:string,email:string,taxvat_formatted:string,address_line:string,"
    f"address:{ADDRESS}>>, "
    "loaded_at timestamp_ntz"
)

AGENT_LEADS = (
    "name string, shift_number bigint, messages_count bigint, unique_messages_count bigint, "
    "success_rate string, messages_count_by_status array<struct<code:string,label:string>>, "
    "report_start date, report_end date, loaded_at timestamp_ntz"
)

AGENT_BOOKINGS = (
    "name string, shift_number bigint, appointments_count bigint, "
    "count_by_procedure_group array<struct<code:string,label:string>>, "
    "report_start date, report_end date, loaded_at timestamp_ntz"
)

FOLLOWUP_ACTIVITY = (
    "report string, name string, count bigint, customer_ids array<bigint>, "
    "report_start date, report_end date, loaded_at timestamp_ntz"
)

ROSTER = "sheet string, person string, store string, shift string, size string"
STORES = "store string, size string"

WORKBOOKS = "file_id bigint, report string, file_name string, content binary"

TABLES = {
    "workbooks": WORKBOOKS,
    "leads": LEADS,
    "appointments": APPOINTMENTS,
    "gross_sales": GROSS_SALES,
    "pending_quotes": PENDING_QUOTES,
    "payments": PAYMENTS,
    "agent_leads": AGENT_LEADS,
    "agent_bookings": AGENT_BOOKINGS,
    "followup_activity": FOLLOWUP_ACTIVITY,
    "roster": ROSTER,
    "stores": STORES,
}


def struct_type(name: str) -> StructType:
    """The declared schema of a landed table as a StructType."""
    return StructType.fromDDL(TABLES[name])
