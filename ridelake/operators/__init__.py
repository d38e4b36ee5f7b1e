"""DataFrame-to-DataFrame operators: cleaning, contract checks, report filters, reports and staging logic."""
