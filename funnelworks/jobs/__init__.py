"""Jobs that write data: table loads, report publishing and maintenance, the CRM state table and the ledger export."""
