"""Domain constants: names and codes used in the raw tables and the report.

The booking event, status codes and paid sources are only defaults for `Business`.
"""

DEVICE = "appmetrica_device_id"

# The grain of traffic, installs and spend is day, source and platform; orders add the venue category.
CHANNEL_KEY = ("source", "ad_category")
CHANNEL_DAY_KEY = ("date", *CHANNEL_KEY)
REPORT_CELL_KEY = (*CHANNEL_DAY_KEY, "spheres")

# App event names.
PUSH_OPEN_EVENT = "push_open"
VENUE_VIEW_EVENT = "venue_view"
SLOT_SELECT_EVENT = "slot_select"
CHECKOUT_EVENT = "checkout_start"
BOOKING_EVENT = "Бронирование успешно выполнено"

# CRM status codes; any other code is an open order.
CLOSED_STATUS = 10
CANCELLED_STATUS = 11

# Platform values in the ad_category column.
MOBILE = "mobile"
WEB = "web"
WEB_QR = "web QR"

# Source codes that the report counts as advertising, and its labels for paid and unpaid traffic.
PAID_SOURCES = ("yandex", "mytarget", "vk_ads", "vk_posev")
PAID_LABEL = "Реклама"
UNPAID_LABEL = "Не реклама"

# Sponsored post sources, whose rules are shadowed by the broader rules for their networks.
SPONSORED_POST_SOURCES = ("vk_posev", "tg_posev")

# Labels for an unknown source or platform, an unknown venue category, and a CRM category
# missing from the lookup table.
UNKNOWN_CHANNEL = "Не определено"
UNKNOWN_SPHERE = "Не определена"
UNLISTED_SPHERE = "нет"

# Decimal types for monetary totals, commission, and a measure's allocated share.
MONEY_TYPE = "decimal(28,4)"
COMMISSION_TYPE = "decimal(28,8)"
SHARE_TYPE = "decimal(28,2)"
