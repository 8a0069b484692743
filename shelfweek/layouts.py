"""Column headers and codes defined by external systems.

Each layout maps internal column names to the headers used by a feed export, a workbook, the warehouse or
a target database. Only readers and writers use these headers.
"""

# The feed's placeholder for an unknown barcode.
UNDEFINED_BARCODE = "No Definido"

# Kinds of input file, either downloaded or submitted.
ARCHIVE_KINDS = ("sales", "stock")
REPORT_KINDS = ("report_old", "report_new")
WORKBOOK_KINDS = ("listing", "catalog", "onboarding", *REPORT_KINDS)
FILE_KINDS = ARCHIVE_KINDS + WORKBOOK_KINDS

# Headers of the zipped sales and stock exports.
SALES_EXPORT = {
    "week_label": "Semanas",
    "chain": "Cadena",
    "sub_chain": "Sub Cadena",
    "store_name": "Local",
    "chain_code": "Cód. Cadena",
    "barcode": "EAN",
    "sold_units": "Unidades",
    "sold_amount": "Costos B2B",
}
STOCK_EXPORT = {
    "snapshot_date": "Fechas",
    "chain": "Cadena",
    "sub_chain": "Sub Cadena",
    "store_name": "Local",
    "chain_code": "Cód. Cadena",
    "barcode": "EAN",
    "store_units": "Stock Locales en Unidades",
    "dc_units": "Stock CD en Unidades",
    "transit_units": "Stock en Tránsito en Unidades",
    "total_units": "Stock Total en Unidades",
}

# Headers of the store listing workbook. The ID header has two spellings.
LISTING_SHEET = {
    "store_name": "Local",
    "store_id": ("Suc. ID", "Suc.ID"),
    "sub_chain": "Sub Cadena",
    "store_code": "Codigo Local",
}

# Headers of the chain catalog workbook.
CATALOG_SHEET = {
    "country": "Pais",
    "sub_chain": "Sub Cadena",
    "chain_id": "CadID",
    "chain_name": "CadNombre",
    "sub_chain_name": "SubCadenaNombre",
    "group_name": "GrpNombre",
}

# Tab name and headers of the channel report workbook.
REPORT_TAB = "tabla"
REPORT_SHEET = {
    "report_year": "Año_GL",
    "report_week": "Semana_GL",
    "channel": "Canal",
    "group_name": "GrpNombre",
    "barcode": "ProPstCodBarras",
    "brand": "MrcNombre",
    "product_group": "AgrProNombre",
    "product_name": "ProPstNombre",
    "product_id": "ProPstID",
    "sold_units": "Sellout unidades",
    "sold_amount": "Sellout $$$",
    "stock_units": "Inventario Unidades",
    "stock_amount": "Inventario $$$",
}

# Column names of the warehouse fact table.
WAREHOUSE_FACT = {
    "product_id": "ProPstID",
    "store_id": "SucID",
    "time_id": "TmpID",
    "sold_units": "SoutCantDesp",
    "sold_amount": "SoutMontoDesp",
    "sold_customer_amount": "SoutMontoCteDesp",
    "store_units": "SoutCantExist",
    "dc_units": "SoutCantCedis",
    "transit_units": "SoutCantTrans",
    "total_units": "SoutCantInv",
    "staple_units": "SoutCantStaple",
    "store_amount": "SoutMontoExist",
    "dc_amount": "SoutMontoCedis",
    "transit_amount": "SoutMontoTrans",
    "total_amount": "SoutMontoInv",
    "staple_amount": "SoutMontoStaple",
}

# Headers of the template used to submit new stores for registration.
ONBOARDING_SHEET = {
    "business_unit": "SucUn",
    "display_name": "SucNombre",
    "description": "SucDescripcion",
    "opened_on": "SucFechaApertura",
    "floor_area": "SucMetros",
    "phone": "SucTelPrincipal",
    "phone_alt": "SucTelAlterno",
    "fax": "SucFax",
    "email": "SucMail",
    "tax_code": "SucRFC",
    "url": "SucURL",
    "joined_on": "SucFechaIng",
    "store_code": "SucCodCliente",
    "store_class": "ClaTndID",
    "chain_id": "CadID",
    "status_code": "StaGenId",
    "city_code": "CidID",
    "street": "DirCalle",
    "exterior_no": "DirNumExterior",
    "interior_no": "DirNumInterior",
    "district": "DirColonia",
    "cross_streets": "DirEntreCalles",
    "postal_code": "CodPstID",
}

# Target databases in which every store is registered. Each assigns its own record IDs.
TARGETS = (1, 2, 3)

# Columns of the target store tables, followed by the columns missing from each target.
STORE_RECORD = {
    "store_id": "SucID",
    "business_unit": "SucUn",
    "display_name": "SucNombre",
    "description": "SucDescripcion",
    "opened_on": "SucFechaApertura",
    "floor_area": "SucMetros",
    "phone": "SucTelPrincipal",
    "phone_alt": "SucTelAlterno",
    "fax": "SucFax",
    "email": "SucMail",
    "tax_code": "SucRFC",
    "url": "SucURL",
    "joined_on": "SucFechaIng",
    "store_code": "SucCodCliente",
    "alt_tax_code": "SucNitAtlas",
    "is_dc": "SucEsCedis",
    "store_class": "ClaTndID",
    "chain_id": "CadID",
    "dock_type": "TipoAndID",
    "status_code": "StaGenId",
    "promoter": "SucPromotor",
}
MISSING_STORE_COLUMNS = {
    1: ("alt_tax_code", "is_dc", "dock_type", "promoter"),
    2: ("email", "url", "promoter"),
    3: ("email", "url"),
}

# Columns of the target address tables, followed by the columns missing from each target.
ADDRESS_RECORD = {
    "address_id": "DirID",
    "street": "DirCalle",
    "exterior_no": "DirNumExterior",
    "interior_no": "DirNumInterior",
    "district": "DirColonia",
    "cross_streets": "DirEntreCalles",
    "postal_code": "CodPstID",
    "settlement_code": "AsenID",
    "city_code": "CidID",
    "owner_type": "TipoEntID",
    "address_type": "TipoDirID",
    "owner_id": "DirEntidadID",
    "status_code": "StaGenID",
}
MISSING_ADDRESS_COLUMNS = {1: ("district", "cross_streets"), 2: (), 3: ()}
