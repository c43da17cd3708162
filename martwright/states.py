"""Order, line and shipment state names used by the source systems."""


class OrderState:
    PREFIX = "SELLER_ORDER_"
    DRAFT = "SELLER_ORDER_DRAFT"
    RESERVED = "SELLER_ORDER_RESERVED"
    PAYMENT_OPEN = "SELLER_ORDER_PAYMENT_OPEN"
    PLACED = "SELLER_ORDER_PLACED"
    HOLD = "SELLER_ORDER_HOLD"
    READY = "SELLER_ORDER_RTS"
    SHIPPED = "SELLER_ORDER_SHIPPED"
    DELIVERED = "SELLER_ORDER_DELIVERED"
    RETURNED = "SELLER_ORDER_RTO"
    BUYER_CANCEL = "SELLER_ORDER_BUYER_CANCEL"
    SELLER_CANCEL = "SELLER_ORDER_SELLER_CANCEL"
    EXPIRED = "SELLER_ORDER_EXPIRED"
    TERMINATED = "SELLER_ORDER_TERMINATED"


class LineState:
    DRAFT = "SELLER_ORDER_LINE_DRAFT"
    RESERVED = "SELLER_ORDER_LINE_RESERVED"


class ShipmentState:
    PREFIX = "SHIPMENT_"
    IN_TRANSIT = "SHIPMENT_IN_TRANSIT"
    ATTEMPTED = "SHIPMENT_ATTEMPTED_UNDELIVERED"
    DELIVERED = "SHIPMENT_DELIVERED"
    RETURNING = "SHIPMENT_RTO"
    RETURN_DELIVERED = "SHIPMENT_RTO_DELIVERED"
    RETURN_TO_SELLER = "SHIPMENT_RTO_TO_SELLER"
    RETURN_ABSORBED = "SHIPMENT_RTO_ABSORBED"
