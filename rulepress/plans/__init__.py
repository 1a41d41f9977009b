"""Job logic, implemented as DataFrame transformations."""
