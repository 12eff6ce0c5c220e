"""Writers: private (customer-grain) and public (aggregate) output folders."""
