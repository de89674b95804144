"""Key columns and sort orders shared by the operators."""

# Identifies a delivery row: an order row paired with one of its shipments, if it has any.
DELIVERY_KEY = ("order_row", "shipment_row")

# Identifies a demand or inventory time series.
SERIES_KEY = ("pharmacy_id", "product_id")

# Sorts delivery rows by order date, with the delivery key as the tiebreaker.
DATE_SORT_KEY = ("order_date", *DELIVERY_KEY)

# Sorts delivery rows in stream arrival order, by the later of the order and shipment receipt times.
ARRIVAL_SORT_KEY = ("arrived_at", *DELIVERY_KEY)

# Sort order for storing and listing feature tables.
STORAGE_SORT_KEY = (*SERIES_KEY, *DATE_SORT_KEY)

ORDER_ID_COLUMNS = ("order_id", "pharmacy_id", "supplier_id", "product_id")
