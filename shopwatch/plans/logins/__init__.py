"""Login security: consecutive failure warnings, account lockouts and attack detection."""
