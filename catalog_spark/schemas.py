"""Spark schemas of the product row and of the payloads the operators parse.

Numbers inside payloads are declared as strings and cast afterwards, because sites send
them as JSON numbers, as numeric text, or with decimals. Statistics are maps, so that an
absent key (default 0) differs from an explicit null (kept NULL).
"""

from pyspark.sql import types as T

OPTION = "struct<key:string,value:string>"
OPTIONS = f"array<{OPTION}>"

# The 19 product fields, in feed order.
PRODUCT_FIELDS = [
    ("name", "string"),
    ("description", "string"),
    ("options", OPTIONS),
    ("url", "string"),
    ("marketplace", "string"),
    ("category_breadcrumb", "string"),
    ("price", "bigint"),
    ("strike_price", "bigint"),
    ("weight", "string"),
    ("brand", "string"),
    ("stock", "bigint"),
    ("shop_name", "string"),
    ("shop_domain", "string"),
    ("image_urls", "array<string>"),
    ("rating", "double"),
    ("review_count", "bigint"),
    ("view_count", "bigint"),
    ("sale_count", "bigint"),
    ("categories", "array<string>"),
]
PRODUCT_COLUMNS = [n for n, _ in PRODUCT_FIELDS]
PRODUCT_DDL = ", ".join(f"{n} {t}" for n, t in PRODUCT_FIELDS)
_OPTION_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
    OPTIONS: T.ArrayType(_OPTION_TYPE),
}
PRODUCT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in PRODUCT_FIELDS])

# One layout document of the batched pasarnusa lookup endpoint. A content component
# carries ``price`` as an object; a variant child carries it as a scalar.
LAYOUT_DOC = (
    "data struct<pdpGetLayout:struct<"
    "basicInfo:struct<shopName:string,weight:string,weightUnit:string,url:string,"
    "category:struct<breadcrumbURL:string,detail:array<struct<name:string>>>,"
    "txStats:map<string,string>,stats:map<string,string>>,"
    "components:array<struct<name:string,data:array<struct<"
    "name:string,price:struct<value:string,slashPriceFmt:string>,stock:struct<value:string>,"
    "content:array<struct<title:string,subtitle:string>>,"
    "media:array<struct<type:string,urlOriginal:string>>,"
    "children:array<struct<price:string,slashPriceFmt:string,optionID:array<string>,"
    "productName:string,productURL:string,picture:struct<urlOriginal:string>,"
    "stock:struct<stock:string>>>,"
    "variants:array<struct<name:string,"
    "option:array<struct<productVariantOptionID:string,value:string>>>>>>>>>>"
)

# One belanjaku product summary document.
SUMMARY_DOC = (
    "data struct<name:string,url:string,weight:string,stock:string,brand:struct<name:string>,"
    "options:array<struct<id:string,selected:boolean,"
    "attributes:array<struct<name:string,value:string>>>>,"
    "categories:array<struct<name:string,url:string>>,"
    "price:struct<offered:string,listed:string>,merchant:struct<name:string,url:string>,"
    "images:array<struct<full:string>>,review:map<string,string>,"
    "statistics:map<string,string>>"
)

# One belanjaku search listing page.
LISTING_DOC = (
    "data struct<paging:struct<total_item:string,total_page:string>,"
    "products:array<struct<formattedId:string,itemSku:string,name:string,"
    "price:struct<minPrice:string>>>>"
)

# Entities of a pasarnusa page state that the walks read.
STATE_IDS = "array<struct<id:string>>"
STATE_ENTITY = (
    "url string, name string, price string, child array<struct<id:string>>, "
    "categories array<struct<id:string>>, products array<struct<id:string>>"
)

# Feed line as read: every number as text so it can be checked before casting.
FEED_LINE_RAW = (
    "name string, description string, options string, url string, marketplace string, "
    "category_breadcrumb string, price string, strike_price string, weight string, "
    "brand string, stock string, shop_name string, shop_domain string, "
    "image_urls array<string>, rating string, review_count string, view_count string, "
    "sale_count string, categories array<string>"
)
