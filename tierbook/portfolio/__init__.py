"""Management of the agency's reference data: territories, rates, the service map and objectives."""
