"""DataFrame transformations that derive tables from accounts, invoices and invoice lines."""
