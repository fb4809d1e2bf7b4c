"""Field definitions for each source export.

These definitions drive the CSV readers, data cleaning, table schemas and quality reports, so this
is the only place where a field needs to be added or changed.
"""

from dataclasses import dataclass, replace

from starmart.model.fields import (
    AGREEMENT,
    CLEANED,
    DECIMAL,
    EVENT_TIME,
    FLAG,
    ORDER_TIME,
    REVIEW_TIME,
    ROUNDED_INT,
    STRIPPED,
    TRUNCATED_INT,
    Field,
)


@dataclass(frozen=True)
class SourceLayout:
    """The layout of a source export.

    ``position`` names the column that holds a record's ordinal position in the source. ``extras``
    are optional fields that are not loaded into the warehouse.
    """

    subject: str
    raw_table: str
    fields: tuple[Field, ...]
    extras: tuple[Field, ...] = ()
    encoding: str = "UTF-8"
    position: str = "src_pos"

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields + self.extras}[name]

    @property
    def headers(self) -> list[str]:
        """The required CSV headers."""
        return [field.header for field in self.fields]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table, with every source field typed as a string."""
        fields = ", ".join(
            f"{field.name} string" for field in self.fields + self.extras
        )
        return f"{self.position} bigint, export_date date, {fields}"


# Headers match the exports exactly, including typos and a trailing space.
SURVEY = SourceLayout(
    "survey",
    "raw_survey",
    (
        Field("age", "Age", TRUNCATED_INT, required=True),
        Field("gender", "Gender", width=10),
        Field("marital_status", "Marital Status", width=20),
        Field("occupation", "Occupation", width=50),
        Field("education", "Educational Qualifications", width=50),
        Field("family_size", "Family size", TRUNCATED_INT, required=True),
        Field("medium_used", "Frequently used Medium", width=50),
        Field("meal_category", "Frequently ordered Meal category ", width=50),
        Field("preference", "Perference", width=50),
        Field("restaurant_rating", "Restaurnat Rating", TRUNCATED_INT, required=True),
        Field("delivery_rating", "Delivery Rating", TRUNCATED_INT, required=True),
        Field("orders_placed", "No. of orders placed", TRUNCATED_INT, required=True),
        Field("delivery_time", "Delivery Time", ROUNDED_INT),
        Field("order_value", "Order Value", TRUNCATED_INT, required=True),
        Field("ease_convenience", "Ease and convenient", AGREEMENT),
        Field("self_cooking", "Self Cooking", FLAG),
        Field("health_concern", "Health Concern", AGREEMENT),
        Field("late_delivery", "Late Delivery", FLAG),
        Field("poor_hygiene", "Poor Hygiene", FLAG),
        Field("bad_experience", "Bad past experience", AGREEMENT),
        Field("more_offers_discount", "More Offers and Discount", AGREEMENT),
        Field("max_wait_time", "Maximum wait time", width=50),
        Field("influence_of_rating", "Influence of rating", width=50),
    ),
)

ORDERS = SourceLayout(
    "orders",
    "raw_orders",
    (
        Field("order_id", "Order ID", width=100, required=True),
        Field("restaurant_id", "Restaurant ID", width=100, required=True),
        Field("restaurant_name", "Restaurant name", STRIPPED, width=200),
        Field("subzone", "Subzone", STRIPPED, width=100),
        Field("city", "City", STRIPPED, width=100),
        Field("customer_id", "Customer ID", width=100, required=True, prefix="ORD_"),
        Field("order_placed_at", "Order Placed At", ORDER_TIME, required=True),
        Field("order_status", "Order Status", width=50),
        Field("delivery_type", "Delivery", width=50),
        Field("distance_text", "Distance", stored_as="distance"),
        Field("items_in_order", "Items in order"),
        Field("instructions", "Instructions"),
        Field("discount_construct", "Discount construct"),
        Field("bill_subtotal", "Bill subtotal", DECIMAL),
        Field("packaging_charges", "Packaging charges", DECIMAL),
        Field("restaurant_discount_promo", "Restaurant discount (Promo)", DECIMAL),
        Field(
            "restaurant_discount_flat",
            "Restaurant discount (Flat offs, Freebies & others)",
            DECIMAL,
        ),
        Field("gold_discount", "Gold discount", DECIMAL),
        Field("brand_pack_discount", "Brand pack discount", DECIMAL),
        Field("total", "Total", DECIMAL),
        Field("cancellation_reason", "Cancellation / Rejection reason"),
        Field(
            "restaurant_compensation", "Restaurant compensation (Cancellation)", DECIMAL
        ),
        Field("restaurant_penalty", "Restaurant penalty (Rejection)", DECIMAL),
        Field("kpt_duration", "KPT duration (minutes)", DECIMAL),
        Field("rider_wait_time", "Rider wait time (minutes)", DECIMAL),
        Field("order_ready_marked", "Order Ready Marked", width=50),
    ),
)

ORDER_UPDATES = replace(ORDERS, raw_table="raw_order_updates", position="update_seq")

EVENTS = SourceLayout(
    "events",
    "raw_app_events",
    (
        Field("user_id", "UserID", width=50),
        Field("session_id", "SessionID", ROUNDED_INT, stored_as="sessionid"),
        Field("event_ts", "Timestamp", EVENT_TIME, width=50, stored_as="timestamp"),
        Field("event_type", "EventType", CLEANED, width=100, stored_as="event_name"),
        Field("product_id", "ProductID", CLEANED, width=100, stored_as="productid"),
        Field("amount", "Amount", DECIMAL),
        Field("outcome", "Outcome", CLEANED, width=100),
    ),
)

REVIEWS = SourceLayout(
    "reviews",
    "raw_reviews",
    (
        Field(
            "user_id",
            "UserId",
            width=50,
            required=True,
            prefix="REV_",
            stored_as="reviewer_id",
        ),
        Field("score", "Score", ROUNDED_INT, required=True),
        Field("review_time", "Time", REVIEW_TIME, width=50, stored_as="time"),
        Field("summary", "Summary", required=True),
    ),
    extras=(Field("product_id", "ProductId"), Field("review_text", "Text")),
    encoding="ISO-8859-1",
)

SUBJECT_LAYOUTS = (SURVEY, ORDERS, EVENTS, REVIEWS)
