"""DataFrame transformations: parsing, categorisation, validation and reporting.

Unless an operator documents otherwise, strings are compared exactly, tickets are not
deduplicated, currencies are not converted, and non-numeric amounts are ignored. With no valid
amounts, a sum of line prices is null and a sum of ticket totals is 0. Ties are broken by name in
ascending code point order.
"""
