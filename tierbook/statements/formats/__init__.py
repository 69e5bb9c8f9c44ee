"""Registry of statement formats. To support a new vendor, add a module that defines `FORMAT` and list it here."""

from tierbook.statements.formats import (
    direct,
    grouped,
    ledger,
    paged,
    payment,
    pivot,
    project,
    remittance,
    shipment,
    tracing,
)

FORMATS = {
    module.FORMAT.name: module.FORMAT
    for module in (
        grouped,
        remittance,
        paged,
        pivot,
        ledger,
        project,
        shipment,
        payment,
        direct,
        tracing,
    )
}
