"""DataFrame operators: table checks, column checks, versioned-table logic and loads."""
