"""Column definitions, canonical statuses and default values for the purchase ledger.

Column names come from the source, in Portuguese: id_da_compra (purchase), data (date), hora (time),
cliente (customer), produto (product), marca (brand), valor (unit price), quantidade (quantity),
frete (shipping fee), total, status, pagamento (payment method), vendedor (seller), cep (postal
code), cidade (city), estado (state) and pais (country).
"""

PURCHASE_ID = "id_da_compra"

# Purchase line columns, in export order.
COLUMNS = (
    "id_da_compra",
    "data",
    "hora",
    "cliente",
    "produto",
    "marca",
    "valor",
    "quantidade",
    "frete",
    "total",
    "status",
    "pagamento",
    "vendedor",
    "cep",
    "cidade",
    "estado",
    "pais",
)

# An export can be cleaned without these columns.
OPTIONAL_COLUMNS = ("data", "hora", "estado", "total")
REQUIRED_COLUMNS = tuple(sorted(set(COLUMNS) - set(OPTIONAL_COLUMNS)))

# In a raw export, every column except the purchase ID is a string.
TEXT_COLUMNS = tuple(name for name in COLUMNS if name != PURCHASE_ID)

AMOUNTS = ("valor", "quantidade", "frete", "total")

# DDL schemas for a purchase line before and after cleaning.
_RAW_TYPES = {PURCHASE_ID: "bigint"} | dict.fromkeys(TEXT_COLUMNS, "string")
_CLEAN_TYPES = _RAW_TYPES | {"data": "date"} | dict.fromkeys(AMOUNTS, "double")
RAW_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _RAW_TYPES.items()
)
CLEAN_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _CLEAN_TYPES.items()
)

# Categorical columns.
CATEGORIES = ("produto", "marca", "vendedor", "cliente", "pais", "cidade", "estado")

# Columns that are written in title case. State codes keep their case.
TITLE_CASE_COLUMNS = (
    "cliente",
    "produto",
    "status",
    "cidade",
    "pais",
    "pagamento",
    "vendedor",
    "marca",
)

# Prices are comparable within the same product and brand.
PRICE_GROUP_KEYS = ("produto", "marca")

# The five canonical order statuses and their known synonyms.
STATUS_SPELLINGS = {
    "Pagamento Confirmado": ("Pgto Confirmado", "PC", "Pago"),
    "Entregue": ("Entg", "Entregue com Sucesso"),
    "Em Separação": ("Sep", "Separando"),
    "Aguardando Pagamento": ("Aguardando Pgto", "aguardando pagamento", "AP"),
    "Em Transporte": ("Transp", "Transportando"),
}
STATUS_SYNONYMS = {
    spelling: status
    for status, spellings in STATUS_SPELLINGS.items()
    for spelling in (status, *spellings)
}

# A row missing any of these amounts is unusable.
REQUIRED_AMOUNTS = ("valor", "quantidade", "total")

# Default values for a missing shipping fee, status, postal code or payment method.
DEFAULTS = {
    "frete": 0.0,
    "status": "Desconhecido",
    "cep": "00000-000",
    "pagamento": "Não Especificado",
}

# The classic output format replaces nulls in these columns with NULL_TEXT.
NON_NULL_TEXT_COLUMNS = ("status", "cep", "pagamento")
NULL_TEXT = "nan"

# Minimum similarity score (0-100) for two names to be treated as the same product.
PRODUCT_SIMILARITY_THRESHOLD = 60
