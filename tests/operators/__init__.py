"""Test operators against reference implementations under every supported execution plan."""
