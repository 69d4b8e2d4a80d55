"""Detect rings of member accounts controlled by a single party, using a retailer's orders, sign-ins and coupons."""
