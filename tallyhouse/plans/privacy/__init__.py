"""Jobs that erase personal data the shop may no longer retain."""
