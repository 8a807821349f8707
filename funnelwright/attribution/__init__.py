"""Attribution of paid conversions to marketing campaigns."""
