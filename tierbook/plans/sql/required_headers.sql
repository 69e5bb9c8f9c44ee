-- Each layout's header row and required headers.
SELECT layout, header_row, trim(unnest(string_split(headers, ';')), ' ' || chr(10)) AS column_name
FROM (VALUES
    ('grouped', 3, 'Sales Rep; Cust. ID; Cust- Name; Name; Address; City; State; Invoice; SKU; Inv Date; Due Date;
        ClosedDate; Days Past; Rep %; Invoice Total; Total Rep Due'),
    ('remittance', 1, 'Agency; Rep; Doc Num; Customer; PO Number; Ship To Zip; Date Paid; Contract; Item Class;
        Comm Rate; Doc Amt; Comm Amt'),
    ('pivot', 0, 'Row Labels; St; ZIP Code; Invoice #; Item; CommRate; Sum of Net Sales Amount; Sum of Comm $'),
    ('ledger', 4, 'Date; Service Lines; Customer; Transaction type; Amount line; Purchase price; Quantity; Num;
        Line order; Purchase description; Sales Rep Name; Sales Rep Territory; Product/Service'),
    ('project', 0, 'Name; Company; Date; Document Number; Customer:Project; Item: Name; Description; Quantity;
        Total; Commission %; Formula; Ship To'),
    ('shipment', 0, 'Invoice ID; Invoice Date; Customer ID; Bill Name; Sales Order ID; Item ID; Item Name;
        Prod Fam; Unit Price; Ship Qty; Customer Type; Ship To Name; Address Ship to; Ship To City;
        Ship To State; Sales Rep Name; Line Amount; Commission %; Commission $'),
    ('payment', 4, 'Date; Transaction Type; Memo/Description; Num; Invoiced; Paid'),
    ('direct', 2, 'Salesperson Number; AR Division Number; Customer Number; Bill To Name; Ship To Name;
        Invoice Number; Invoice Date; Customer PO Number; Item Code; Alias Item Number; Item Code Description;
        Quantity Ordered; Qty Shipped; Quantity Backordered; Unit Price; Extension; Comment; Order Date;
        Sales Order Number; Ship To State; Ship To Zip Code; UD F LOTBUS; Commission Percentage;
        Commission Amount'),
    ('tracing', 3, 'Source; Sales Group; Source ID; Account Number; Account Name; Street; City; State; Zip;
        Description; Part #; Invoice Date; Qty Shipped; UOM; Sales Price; Sales Total; Commission; Unit Price;
        Agreement'),
    ('territory_sheet', 0, 'Source; Customer field; Data field value; Sales Rep name; Valid from'),
    ('rate_sheet', 0, 'Sales Rep Name; Commission tier 1 rate; Commission tier 2 rate'),
    ('objective_sheet', 0, 'Product line; Sales Rep name; Commission tier threshold; January; February; March;
        April; May; June; July; August; September; October; November; December'),
    ('service_sheet', 0, 'Service Lines; Product Lines')
) AS layouts (layout, header_row, headers)
